-- The summary of a warehouse with the match fact `fact`, in which `teams` and `players` have keys.
WITH balls AS (
    SELECT * REPLACE (
        if(batting_team IN (FROM teams), batting_team, NULL) AS batting_team,
        if(bowling_team IN (FROM teams), bowling_team, NULL) AS bowling_team,
        if(batter IN (FROM players), batter, NULL) AS batter,
        if(bowler IN (FROM players), bowler, NULL) AS bowler,
        if(non_striker IN (FROM players), non_striker, NULL) AS non_striker,
        if(player_dismissed IN (FROM players), player_dismissed, NULL) AS player_dismissed,
        if(fielder IN (FROM players), fielder, NULL) AS fielder
    )
    FROM $silver_deliveries_clean
),
bowlers AS (
    SELECT sum(total_runs) - sum(extra_runs) AS conceded
    FROM balls WHERE bowler IS NOT NULL GROUP BY bowler HAVING count(*) >= 6
),
team_years AS (SELECT DISTINCT unnest([team1, team2]) AS team, year(match_date) AS match_year FROM fact),
team_runs AS (
    SELECT batting_team AS team, year(match_date) AS match_year, sum(total_runs) AS runs
    FROM balls JOIN fact USING (match_id)
    GROUP BY ALL
),
totals (relation, row_count, control_total, null_keys) AS (
    SELECT 'bronze.matches', count(*), 0, 0 FROM raw_matches
    UNION ALL SELECT 'bronze.deliveries', count(*), 0, 0 FROM raw_deliveries
    UNION ALL SELECT 'silver.matches_clean', count(*), sum(result_margin), 0 FROM fact
    UNION ALL SELECT 'silver.deliveries_clean', count(*), sum(total_runs), 0 FROM balls
    UNION ALL SELECT 'silver.dim_teams', count(*), 0, 0 FROM all_members WHERE dimension = 'team'
    UNION ALL SELECT 'silver.dim_venues', count(*), 0, 0 FROM all_members WHERE dimension = 'venue'
    UNION ALL SELECT 'silver.dim_umpires', count(*), 0, 0 FROM all_members WHERE dimension = 'umpire'
    UNION ALL
    SELECT 'silver.dim_players', count(*), 0, 0
    FROM (SELECT member_name FROM all_members WHERE dimension = 'player' UNION FROM players)
    UNION ALL
    SELECT 'silver.fact_matches', count(*), sum(result_margin),
           sum(8 - list_count([venue_name, team1, team2, toss_winner, winner, player_of_match, umpire1, umpire2]))
    FROM fact
    UNION ALL
    SELECT 'silver.fact_deliveries', count(*), sum(total_runs),
           sum(7 - list_count([batting_team, bowling_team, batter, bowler, non_striker, player_dismissed, fielder]))
    FROM balls
    UNION ALL
    SELECT 'gold.mart_batsman_performance', count(DISTINCT batter), sum(batsman_runs), 0
    FROM balls WHERE batter IS NOT NULL
    UNION ALL SELECT 'gold.mart_bowler_performance', count(*), sum(conceded), 0 FROM bowlers
    UNION ALL
    SELECT 'gold.mart_team_standings', count(*), sum(runs), 0
    FROM team_years LEFT JOIN team_runs USING (team, match_year)
    WHERE team IS NOT NULL
)
SELECT relation, row_count, coalesce(control_total, 0)::BIGINT AS control_total,
       coalesce(null_keys, 0)::BIGINT AS null_keys
FROM totals
