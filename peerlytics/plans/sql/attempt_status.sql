-- One status row per attempt for dashboards.
WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
a AS (SELECT DISTINCT id AS check_id, task FROM checks),
f AS (SELECT check_id, CAST(min(time) AS DATE) AS check_date FROM p2p WHERE state IN ('Start', 'Success', 'Failure') GROUP BY check_id),
x AS (SELECT check_id, xp_amount FROM (SELECT check_id, xp_amount, row_number() OVER (PARTITION BY check_id ORDER BY id DESC) AS rn FROM xp WHERE xp_amount IS NOT NULL) WHERE rn = 1),
o AS (SELECT a.check_id, f.check_date, CAST(x.xp_amount AS BIGINT) * 5 >= CAST(t.max_xp AS BIGINT) * 4 AS check_success
      FROM a LEFT JOIN f USING (check_id) LEFT JOIN x USING (check_id) LEFT JOIN tasks t ON t.title = a.task)
SELECT c.id AS check_id, c.peer, c.task, c.date, r.state AS review_state, g.state AS grader_state,
       coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed,
       o.check_date, o.check_success
FROM (SELECT DISTINCT id, peer, task, date FROM checks) c
LEFT JOIN r ON r.check_id = c.id LEFT JOIN g ON g.check_id = c.id LEFT JOIN o ON o.check_id = c.id
