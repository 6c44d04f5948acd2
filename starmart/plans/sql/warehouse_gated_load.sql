WITH staged AS (
    SELECT 'matches' AS source, file_id, id AS spelt FROM $match_file_rows
    UNION ALL
    SELECT 'deliveries', file_id, match_id FROM $delivery_file_rows
),
submissions AS (
    SELECT source, file_id, try_cast(regexp_extract(spelt, '^ *([+-]?\d+) *\z', 1) AS BIGINT) AS match_id,
           count(*) AS staged_rows, count(DISTINCT spelt) AS spellings
    FROM staged
    GROUP BY ALL
),
clean AS (
    SELECT 'matches' AS source, file_id, id AS match_id, [player_of_match] AS players,
           greatest(length(venue) - 300, length(match_type) - 100, length(method) - 100, length(super_over) - 10,
                    length(toss_decision) - 50, length(result) - 50,
                    list_max([length(x) FOR x IN [city, player_of_match, team1, team2]]) - 200,
                    list_max([length(x) FOR x IN [toss_winner, winner, umpire1, umpire2]]) - 200) AS excess
    FROM $landed_matches
    UNION ALL
    SELECT 'deliveries', file_id, match_id, [batter, bowler, non_striker, player_dismissed, fielder] AS players,
           greatest(list_max([length(x) FOR x IN players || [batting_team, bowling_team]]) - 100,
                    length(extras_type) - 50, length(dismissal_kind) - 50)
    FROM (WITH raw_deliveries AS $delivery_file_rows FROM $silver_deliveries_clean)
),
faults AS (
    SELECT source, file_id, match_id, max(excess) > 0 AS too_long,
           bool_or(player <> 'NA' AND player IN (SELECT player_fullname FROM player_names)
                   AND player NOT IN (SELECT player_name FROM player_names)) AS clash
    FROM (SELECT *, unnest(players) AS player FROM clean)
    GROUP BY ALL
),
judged AS (
    SELECT source, file_id, match_id, staged_rows,
           CASE WHEN match_id IS NULL THEN 'bad_id' WHEN source = 'matches' AND spellings > 1 THEN 'id_clash'
                WHEN too_long THEN 'too_long' WHEN clash THEN 'fullname_clash' ELSE 'accepted' END AS verdict
    FROM submissions LEFT JOIN faults USING (source, file_id, match_id)
)
SELECT *, CASE WHEN file_id = max(file_id) FILTER (verdict = 'accepted') OVER (PARTITION BY source, match_id)
               THEN if(source = 'matches', 1, staged_rows) ELSE 0 END AS stored_rows
FROM judged
