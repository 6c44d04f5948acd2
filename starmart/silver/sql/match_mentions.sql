-- Every name that a relation `matches` holds for a dimension, with the city for a venue.
SELECT 'team' AS dimension, unnest([team1, team2]) AS member_name, NULL::VARCHAR AS city FROM matches
UNION ALL SELECT 'umpire', unnest([umpire1, umpire2]), NULL FROM matches
UNION ALL SELECT 'player', player_of_match, NULL FROM matches
UNION ALL SELECT 'venue', venue, city FROM matches
