-- Day of each attempt's first valid review event, and whether its XP reached 80% of the task maximum.
WITH a AS (SELECT DISTINCT id AS check_id, task FROM checks),
f AS (SELECT check_id, CAST(min(time) AS DATE) AS check_date FROM p2p WHERE state IN ('Start', 'Success', 'Failure') GROUP BY check_id),
x AS (SELECT check_id, xp_amount FROM (SELECT check_id, xp_amount, row_number() OVER (PARTITION BY check_id ORDER BY id DESC) AS rn FROM xp WHERE xp_amount IS NOT NULL) WHERE rn = 1),
o AS (SELECT a.check_id, f.check_date, CAST(x.xp_amount AS BIGINT) * 5 >= CAST(t.max_xp AS BIGINT) * 4 AS check_success
      FROM a LEFT JOIN f USING (check_id) LEFT JOIN x USING (check_id) LEFT JOIN tasks t ON t.title = a.task)
SELECT * FROM o
