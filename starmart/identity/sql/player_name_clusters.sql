-- Compares all pairs within a team. Stripping accents stands in for NFKD, which is enough for Latin names.
WITH RECURSIVE squads AS (
    SELECT player_name, team_name, count(*) AS appearances
    FROM (
        SELECT unnest([batter, non_striker, bowler]) AS player_name,
               unnest([batting_team, batting_team, bowling_team]) AS team_name
        FROM $silver_deliveries_clean
    )
    WHERE player_name <> 'NA'
    GROUP BY ALL
),
forms AS (
    SELECT *, regexp_replace(lower(strip_accents(player_name)), '[^\p{L}\p{Nd}]', '', 'g') AS form
    FROM squads WHERE team_name <> 'NA' AND form <> ''
),
links AS (
    SELECT DISTINCT a.player_name AS one, b.player_name AS other
    FROM forms AS a JOIN forms AS b USING (team_name)
    WHERE abs(strlen(a.form) - strlen(b.form)) <= 1 AND levenshtein(a.form, b.form) <= 1
),
reached (player_name, one) AS (
    SELECT player_name, player_name FROM squads
    UNION
    SELECT player_name, other FROM reached JOIN links USING (one)
),
totals AS (SELECT player_name AS one, sum(appearances)::BIGINT AS uses FROM squads GROUP BY ALL)
SELECT player_name, first(one ORDER BY uses DESC, one) AS canonical_name,
       max(uses) FILTER (one = player_name) AS appearances, count(*) AS cluster_size
FROM reached JOIN totals USING (one)
GROUP BY player_name
