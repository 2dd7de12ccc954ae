-- One row per peer: completed tasks and the XP of their latest attempts, points, block finished, early arrivals.
WITH done AS (SELECT peer, task FROM (WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
la AS (SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1)
SELECT la.peer, la.task, coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed FROM la LEFT JOIN r ON r.check_id = la.check_id LEFT JOIN g ON g.check_id = la.check_id) WHERE completed),
latest AS (SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1),
award AS (SELECT check_id, arg_max(xp_amount, id) AS amount FROM xp WHERE xp_amount IS NOT NULL GROUP BY check_id),
finished AS (SELECT d.peer, count(*) AS n, sum(coalesce(a.amount, 0)) AS total FROM done d JOIN latest l ON l.peer = d.peer AND l.task = d.task
             LEFT JOIN award a ON a.check_id = l.check_id GROUP BY d.peer),
balances AS (WITH l AS (SELECT DISTINCT * FROM transferred_points WHERE points_amount IS NOT NULL),
s AS (SELECT checking_peer AS peer, points_amount AS amount FROM l
      UNION ALL
      SELECT checked_peer, -points_amount FROM l)
SELECT peer, CAST(sum(amount) AS INTEGER) AS points_change FROM s GROUP BY peer),
finishers AS (WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
la AS (SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1),
tc AS (SELECT la.peer, la.task, coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed FROM la LEFT JOIN r ON r.check_id = la.check_id LEFT JOIN g ON g.check_id = la.check_id),
m AS (SELECT title, parent_task FROM tasks WHERE starts_with(title, $block)),
f AS (SELECT max(title) AS title FROM m WHERE title NOT IN (SELECT parent_task FROM m WHERE parent_task IS NOT NULL))
SELECT DISTINCT tc.peer FROM tc JOIN f ON tc.task = f.title WHERE tc.completed),
early AS (SELECT peer FROM (SELECT DISTINCT * FROM time_tracking)
WHERE state = 1 AND time < $t GROUP BY peer HAVING count(*) >= $n)
SELECT p.peer, coalesce(f.n, 0) AS tasks_completed, CAST(coalesce(f.total, 0) AS BIGINT) AS total_xp, coalesce(b.points_change, 0) AS points_change,
       p.peer IN (SELECT peer FROM finishers) AS finished_block, p.peer IN (SELECT peer FROM early) AS came_early
FROM (SELECT DISTINCT nickname AS peer FROM peers) p LEFT JOIN finished f ON f.peer = p.peer LEFT JOIN balances b ON b.peer = p.peer
