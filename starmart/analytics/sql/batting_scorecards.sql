WITH played AS $placed_balls,
sightings AS (
    SELECT match_id, inning, over_no, ball, unnest([batter, non_striker]) AS player_name, unnest([1, 2]) AS side
    FROM played
),
arrivals AS (
    FROM sightings WHERE player_name <> 'NA'
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, player_name ORDER BY over_no, ball, side) = 1
),
figures AS (
    SELECT match_id, inning, batter AS player_name, sum(batsman_runs)::BIGINT AS runs,
           count(*) FILTER (extras_type <> 'wides') AS balls, count(*) FILTER (batsman_runs = 4) AS fours,
           count(*) FILTER (batsman_runs = 6) AS sixes
    FROM played
    GROUP BY ALL
),
outs AS (
    SELECT match_id, inning, player_dismissed AS player_name, is_wicket, dismissal_kind, bowler
    FROM played
    WHERE is_wicket = 1
    QUALIFY row_number() OVER (
        PARTITION BY match_id, inning, player_dismissed
        ORDER BY over_no, ball, dismissal_kind NULLS FIRST, bowler NULLS FIRST
    ) = 1
)
SELECT match_id, inning, player_name,
       row_number() OVER (PARTITION BY match_id, inning ORDER BY over_no, ball, side, player_name)::INT
           AS batting_order,
       coalesce(COLUMNS(['runs', 'balls', 'fours', 'sixes']), 0),
       is_wicket IS NOT NULL AS is_out, dismissal_kind, bowler
FROM arrivals
LEFT JOIN figures USING (match_id, inning, player_name)
LEFT JOIN outs USING (match_id, inning, player_name)
