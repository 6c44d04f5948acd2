SELECT match_id, inning, sum(coalesce(total_runs, 0))::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets,
       count(*) FILTER (extras_type NOT IN ('wides', 'noballs')) AS legal_balls,
       max(over_no) AS last_over, last(ball ORDER BY over_no, ball) AS last_ball,
       last(batter ORDER BY over_no, ball) AS last_batter, last(bowler ORDER BY over_no, ball) AS last_bowler,
       max(sent_at) AS updated_at
FROM $current_events
GROUP BY match_id, inning
