WITH members AS (
    SELECT player_id, player_name, coalesce(canonical_name, player_name) AS survivor, listed.player_fullname AS listed
    FROM $silver_players_top_up AS everyone
    LEFT JOIN $player_name_clusters AS clusters USING (player_name)
    LEFT JOIN player_names AS listed USING (player_name)
),
uses AS (
    SELECT player_of_match AS player_name, 0 AS role, 0 AS batsman_runs FROM $silver_matches_clean
    UNION ALL
    SELECT unnest([batter, bowler, non_striker, player_dismissed, fielder]), unnest([1, 2, 3, 4, 5]), batsman_runs
    FROM $silver_deliveries_clean
)
SELECT max(player_id) FILTER (m.player_name = survivor) AS player_id, survivor AS player_name,
       coalesce(max(listed) FILTER (m.player_name = survivor), arg_min(listed, m.player_name), survivor)
       AS player_fullname,
       count(DISTINCT player_id) AS spellings, count(*) FILTER (role = 0) AS awards,
       count(*) FILTER (role = 1) AS as_batter, count(*) FILTER (role = 2) AS as_bowler,
       count(*) FILTER (role = 3) AS as_non_striker, count(*) FILTER (role = 4) AS as_dismissed,
       count(*) FILTER (role = 5) AS as_fielder, coalesce(sum(batsman_runs) FILTER (role = 1), 0)::BIGINT AS runs
FROM members AS m LEFT JOIN (FROM uses WHERE player_name <> 'NA') USING (player_name)
GROUP BY survivor
