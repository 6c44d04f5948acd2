-- The known names in any role of the clean balls.
SELECT DISTINCT player_name
FROM (SELECT unnest([batter, bowler, non_striker, player_dismissed, fielder]) AS player_name
      FROM $silver_deliveries_clean)
WHERE player_name <> 'NA'
