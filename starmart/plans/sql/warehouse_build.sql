WITH raw_matches AS $bronze_matches_load,
raw_deliveries AS $bronze_deliveries_load,
all_members AS $standard_dimensions,
fact AS $silver_fact_matches,
teams AS (SELECT member_name FROM all_members WHERE dimension = 'team'),
players AS (SELECT member_name FROM all_members WHERE dimension = 'player' AND member_name <> 'NA'
            UNION FROM $ball_players)
SELECT * FROM $control_totals
