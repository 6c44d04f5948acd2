SELECT member_id AS umpire_id, member_name AS umpire_name FROM $standard_dimensions WHERE dimension = 'umpire'
