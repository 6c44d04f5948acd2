SELECT member_id AS venue_id, member_name AS venue_name, city FROM $standard_dimensions WHERE dimension = 'venue'
