-- Attempts whose peer has not completed some prerequisite, found by following the tasks' parents.
WITH RECURSIVE needs AS (
    SELECT title AS task, parent_task AS required, 1 AS steps, [parent_task] AS chain FROM tasks WHERE parent_task IS NOT NULL
    UNION ALL
    SELECT n.task, t.parent_task, n.steps + 1, list_append(n.chain, t.parent_task)
    FROM needs n JOIN tasks t ON t.title = n.required WHERE t.parent_task IS NOT NULL AND NOT list_contains(n.chain, t.parent_task)
),
completion AS (WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
la AS (SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1)
SELECT la.peer, la.task, coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed FROM la LEFT JOIN r ON r.check_id = la.check_id LEFT JOIN g ON g.check_id = la.check_id)
SELECT DISTINCT c.id AS check_id, c.peer, c.task, n.required AS missing_task, n.steps
FROM checks c JOIN needs n ON n.task = c.task
WHERE NOT EXISTS (SELECT 1 FROM completion d WHERE d.completed AND d.peer = c.peer AND d.task = n.required)
