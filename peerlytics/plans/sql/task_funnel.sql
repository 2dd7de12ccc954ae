-- Peers free to start each task, those of them who started it, and those who completed it.
WITH roster AS (SELECT DISTINCT nickname AS peer FROM peers),
progress AS (WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
la AS (SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1)
SELECT la.peer, la.task, coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed FROM la LEFT JOIN r ON r.check_id = la.check_id LEFT JOIN g ON g.check_id = la.check_id),
ready AS (SELECT t.title, r.peer FROM tasks t CROSS JOIN roster r
          WHERE t.parent_task IS NULL OR (t.parent_task IN (SELECT title FROM tasks) AND EXISTS (
            SELECT 1 FROM progress p WHERE p.completed AND p.peer = r.peer AND p.task = t.parent_task)))
SELECT t.title AS task, count(r.peer) AS ready_peers, count(p.peer) AS started_peers, count(*) FILTER (p.completed) AS completed_peers
FROM tasks t LEFT JOIN ready r ON r.title = t.title LEFT JOIN progress p ON p.peer = r.peer AND p.task = t.title
GROUP BY t.title
