WITH members AS (SELECT player_name, true AS played FROM $ball_players)
SELECT row_number() OVER (ORDER BY played NULLS LAST, player_name)::INTEGER AS player_id, player_name,
       coalesce(listed.player_fullname, player_name) AS player_fullname,
       CASE WHEN played IS NULL THEN 'inserted'
            WHEN listed.player_fullname = player_name THEN 'unchanged'
            WHEN listed.player_fullname <> player_name THEN 'updated'
            ELSE 'unlisted' END AS outcome
FROM members FULL JOIN player_names AS listed USING (player_name)
