-- An attempt is complete when its latest review is Success and the grader passed or never ran.
WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1)
SELECT c.id AS check_id,
       coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed
FROM (SELECT DISTINCT id FROM checks) c
LEFT JOIN r ON r.check_id = c.id
LEFT JOIN g ON g.check_id = c.id
