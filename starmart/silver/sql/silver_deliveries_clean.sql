SELECT * REPLACE (
    try_cast(regexp_extract(match_id, '^ *([+-]?\d+) *\z', 1) AS BIGINT) AS match_id,
    try_cast(regexp_extract(inning, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS inning,
    trim(batting_team, ' ') AS batting_team,
    trim(bowling_team, ' ') AS bowling_team,
    try_cast(regexp_extract(over_no, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS over_no,
    try_cast(regexp_extract(ball, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS ball,
    trim(batter, ' ') AS batter,
    trim(bowler, ' ') AS bowler,
    trim(non_striker, ' ') AS non_striker,
    try_cast(regexp_extract(batsman_runs, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS batsman_runs,
    try_cast(regexp_extract(extra_runs, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS extra_runs,
    try_cast(regexp_extract(total_runs, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS total_runs,
    coalesce(trim(extras_type, ' '), 'NA') AS extras_type,
    regexp_full_match(lower(coalesce(is_wicket, '')), ' *(1|true|yes) *')::INTEGER AS is_wicket,
    trim(player_dismissed, ' ') AS player_dismissed,
    trim(dismissal_kind, ' ') AS dismissal_kind,
    trim(fielder, ' ') AS fielder
)
FROM raw_deliveries
