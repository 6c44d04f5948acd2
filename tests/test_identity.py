import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmart.identity.players import player_name_clusters
from starmart.identity.venues import resolve_venue_aliases
from starmart.inputs import Inputs
from starmart.silver.dimensions import venue_members
from tests.brute_force import edit_distance, find_connected_components
from tests.rows import (
    ball,
    create_deliveries_df,
    match,
    create_matches_df,
    collect_sorted_tuples,
)


def bare(name):
    return "".join(
        c
        for c in unicodedata.normalize("NFKD", name).lower()
        if c.isalpha() or c.isdecimal()
    )


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_name_clusters_match_pairwise_comparison(spark, request, data):
    deliveries_df = Inputs(spark, request.getfixturevalue(data)).balls()
    name_counts = Counter()
    names_by_team = defaultdict(set)
    for row in deliveries_df.toArrow().to_pylist():
        for role, team_column in (
            ("batter", "batting_team"),
            ("non_striker", "batting_team"),
            ("bowler", "bowling_team"),
        ):
            if row[role] not in (None, "NA"):
                name_counts[row[role]] += 1
                names_by_team[row[team_column]].add(row[role])
    components = find_connected_components(
        (left, right)
        for team in names_by_team.keys() - {None, "NA"}
        for left, right in combinations(filter(bare, names_by_team[team]), 2)
        if edit_distance(bare(left), bare(right)) <= 1
    )
    clusters = {name: components.get(name, {name}) for name in name_counts}
    assert collect_sorted_tuples(player_name_clusters(deliveries_df)) == sorted(
        (
            name,
            min(cluster, key=lambda candidate: (-name_counts[candidate], candidate)),
            name_counts[name],
            len(cluster),
        )
        for name, cluster in clusters.items()
    )


def test_names_are_linked_only_through_a_shared_team(spark):
    names_by_team = {
        "Reds": ["A Ash", "A Asch"],
        "Blues": ["A Asch", "A Aschy"],
        "Greens": ["a ash"],
        "NA": ["A Ash", "A.Ash"],
    }
    rows = [
        ball(batting_team=team, batter=name)
        for team, names in names_by_team.items()
        for name in names
    ]
    clusters_df = player_name_clusters(create_deliveries_df(spark, rows)).filter(
        "cluster_size > 1"
    )
    assert collect_sorted_tuples(clusters_df, "player_name", "canonical_name") == [
        (n, "A Asch") for n in ("A Asch", "A Aschy", "A Ash")
    ]


def test_venue_aliases_resolve_to_canonical_venue(spark):
    expected = {
        ("Elm Park", "Alton"): ("Elm Park", "Alton", "stated"),
        ("ELM PARK", "ALTON"): ("Elm Park", "Alton", "stated"),
        ('"Elm Park ""The Kettle"", Mill Quay"', "Alton"): (
            "Elm Park",
            "Alton",
            "stated",
        ),
        ("Elm Park (covers on, replayed)", "NA"): ("Elm Park", "Alton", "ground_name"),
        ("Town Ground, Low Heath, Gate 2", "Brook"): ("Town Ground", "Brook", "stated"),
        ("Town Ground, High Cross, Gate 2", "Cole"): ("Town Ground", "Cole", "stated"),
        ('"Town Ground, Low Heath"', "NA"): ("Town Ground", "Brook", "address"),
        ("Town Ground, Cole", "Unknown City"): ("Town Ground", "Cole", "address"),
        ("Town Ground, Gate 2", "NA"): ("Town Ground", "Unknown City", "unresolved"),
        ("Town Ground", "Unknown City"): ("Town Ground", "Unknown City", "unresolved"),
    }
    matches_df = create_matches_df(
        spark,
        [
            match(id=n, venue=venue, city=city)
            for n, (venue, city) in enumerate(expected)
        ],
    )
    assert {
        row[:2]: row[2:5]
        for row in collect_sorted_tuples(resolve_venue_aliases(matches_df))
    } == expected


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_every_venue_member_is_resolved_once(spark, request, data):
    matches_df = Inputs(spark, request.getfixturevalue(data)).matches()
    aliases_df = resolve_venue_aliases(matches_df)
    assert collect_sorted_tuples(
        aliases_df, "venue_name", "city"
    ) == collect_sorted_tuples(venue_members(matches_df))
    canonical_venues = set(
        collect_sorted_tuples(
            aliases_df, "canonical_venue", "canonical_city", "ground_matches"
        )
    )
    assert len(canonical_venues) < aliases_df.count()
    assert (
        sum(venue[2] for venue in canonical_venues)
        == matches_df.filter("venue <> 'NA'").count()
    )
