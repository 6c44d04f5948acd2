"""A synthetic season of four matches and eleven deliveries, with hand-calculated expected mart rows."""

from pathlib import Path

from tests.rows import BALL_HEADER, MATCH_HEADER, write_file

MATCHES_CSV = """\
1,2007/08,Alton,2008-04-18,League,A Ash,Oval,Reds,Blues,Blues,field,Reds,runs,9,15,20,N,NA,U One,U Two
2,2009,Brook,2009-04-20,League,B Birch,"Park, East",Blues,Reds,Blues,bat,Blues,runs,3,7,9.2,N,D/L,U One,U Three
3,2009,,2009-05-01,League,NA,Dome,Reds,Greens,Greens,field,NA,no result,NA,NA,NA,N,NA,U Two,U Three
4,2009,Cole,2009-05-09,Playoff,C Cedar,"Bowl, North, Gate 2",Greens,Blues,Greens,bat,Blues,wickets,5,150,20,N,NA,\
U Two,U One""".splitlines()

DELIVERIES_CSV = """\
1,1,Reds,Blues,0,1,A Ash,B Birch,D Dale,4,0,4,,0,NA,NA,NA
1,1,Reds,Blues,0,2, A Ash ,B Birch,D Dale,6,0,6,,0,NA,NA,NA
1,1,Reds,Blues,0,3,A Ash,B Birch,D Dale,0,1,1,wides,0,NA,NA,NA
1,1,Reds,Blues,0,4,A Ash,B Birch,D Dale,1,0,1,,0,NA,NA,NA
1,1,Reds,Blues,0,5,D Dale,B Birch,A Ash,2,0,2,NA,no,NA,NA,NA
1,1,Reds,Blues,0,6,D Dale,B Birch,A Ash,0,0,0,,0,NA,NA,NA
1,1,Reds,Blues,0,7,D Dale,B Birch,A Ash,0,0,0,,TRUE,D Dale,run out,E Elm
1,2,Blues,Reds,0,1,B Birch,A Ash,C Cedar,4,1,5,noballs,0,NA,NA,NA
2,1,Blues,Reds,0,1,B Birch,A Ash,C Cedar,6,0,6,,0,NA,NA,NA
2,1,Blues,Reds,0,2,B Birch,A Ash,C Cedar,x,0,0,,1,B Birch,bowled,NA
99,1,Blues,Reds,0,1,C Cedar,A Ash,B Birch,1,0,1,,0,NA,NA,NA""".splitlines()

EXPECTED_BATTING = [
    (1, "A Ash", "A Ash", 4, 11, 275.0, 1, 1),
    (2, "B Birch", "B Birch", 3, 10, 333.33, 1, 1),
    (3, "C Cedar", "C Cedar", 1, 1, 100.0, 0, 0),
    (4, "D Dale", "D Dale", 3, 2, 66.67, 0, 0),
]
EXPECTED_BOWLING = [(2, "B Birch", "B Birch", 7, 1.2, 13, 1, 11.14)]
EXPECTED_STANDINGS = [
    ("Blues", 2008, 1, 0, 1, 5),
    ("Blues", 2009, 2, 2, 1, 6),
    ("Greens", 2009, 2, 0, 2, 0),
    ("Reds", 2008, 1, 1, 0, 14),
    ("Reds", 2009, 2, 0, 0, 0),
]


def write_season(base_dir: Path) -> tuple[str, str]:
    """Write the match and delivery CSV files and return their directories."""
    write_file(base_dir / "matches" / "season.csv", MATCH_HEADER, MATCHES_CSV)
    write_file(base_dir / "balls" / "season.csv", BALL_HEADER, DELIVERIES_CSV)
    return str(base_dir / "matches"), str(base_dir / "balls")
