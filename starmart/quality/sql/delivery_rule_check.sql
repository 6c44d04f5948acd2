SELECT *,
       list_count([match_id, inning, over_no, ball]) < 4 AS no_position,
       coalesce('NA' IN (batting_team, bowling_team, batter, bowler), true) AS no_name,
       list_count([batsman_runs, extra_runs, total_runs]) < 3 OR least(batsman_runs, extra_runs, total_runs) < 0
           OR total_runs::BIGINT - extra_runs <> batsman_runs AS bad_runs,
       coalesce(extra_runs > 0, false) <> (extras_type <> 'NA') AS bad_extras,
       (is_wicket = 1) <> coalesce(player_dismissed <> 'NA', false) AS bad_wicket
FROM $silver_deliveries_clean
WHERE no_position OR no_name OR bad_runs OR bad_extras OR bad_wicket
