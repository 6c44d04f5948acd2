WITH balls AS (
    SELECT *, row_number() OVER (
        ORDER BY [coalesce(x::HUGEINT, -1e19::HUGEINT) FOR x IN [match_id, inning, over_no, ball]],
                 [coalesce('.' || x, '') FOR x IN [batting_team, bowling_team, batter, bowler, non_striker]],
                 batsman_runs NULLS FIRST, extra_runs NULLS FIRST, total_runs NULLS FIRST, extras_type, is_wicket,
                 player_dismissed NULLS FIRST, dismissal_kind NULLS FIRST, fielder NULLS FIRST
    ) AS delivery_id
    FROM $silver_deliveries_clean
),
teams AS $silver_dim_teams,
players AS (SELECT * FROM $silver_players_top_up WHERE player_name <> 'NA'),
keyed AS (
    SELECT *,
           (SELECT team_id FROM teams WHERE team_name = batting_team) AS batting_team_id,
           (SELECT team_id FROM teams WHERE team_name = bowling_team) AS bowling_team_id,
           (SELECT player_id FROM players WHERE player_name = batter) AS batter_id,
           (SELECT player_id FROM players WHERE player_name = bowler) AS bowler_id,
           (SELECT player_id FROM players WHERE player_name = non_striker) AS non_striker_id,
           (SELECT player_id FROM players WHERE player_name = player_dismissed) AS player_dismissed_id,
           (SELECT player_id FROM players WHERE player_name = fielder) AS fielder_id
    FROM balls
)
SELECT delivery_id, match_id, inning, batting_team_id, bowling_team_id, over_no, ball, batter_id, bowler_id,
       non_striker_id, batsman_runs, extra_runs, total_runs, extras_type, is_wicket, player_dismissed_id,
       dismissal_kind, fielder_id,
       if(batting_team_id > 0, batting_team, NULL) AS batting_team,
       if(bowling_team_id > 0, bowling_team, NULL) AS bowling_team,
       nullif(COLUMNS(['batter', 'bowler', 'non_striker', 'player_dismissed', 'fielder']), 'NA')
FROM keyed
