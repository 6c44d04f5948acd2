SELECT member_id AS team_id, member_name AS team_name FROM $standard_dimensions WHERE dimension = 'team'
