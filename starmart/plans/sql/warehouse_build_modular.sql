WITH raw_matches AS $bronze_matches_load,
raw_deliveries AS $bronze_deliveries_load,
all_members AS $modular_dimensions,
fact AS $modular_fact_matches,
teams AS (SELECT member_name FROM all_members WHERE dimension = 'team'),
players AS (SELECT member_name FROM all_members WHERE dimension = 'player' UNION FROM $ball_players)
SELECT * FROM $control_totals
