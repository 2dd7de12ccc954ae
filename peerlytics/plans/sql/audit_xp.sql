-- Stored XP rows the XP rule refuses.
WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
la AS (SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1),
tc AS (SELECT la.peer, la.task, coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed FROM la LEFT JOIN r ON r.check_id = la.check_id LEFT JOIN g ON g.check_id = la.check_id),
a AS (SELECT DISTINCT id, peer, task FROM checks),
j AS (SELECT x.id AS seq, x.check_id, x.xp_amount,
             CASE WHEN a.id IS NULL THEN 'attempt does not exist'
                  WHEN NOT coalesce(tc.completed, false) THEN 'latest attempt at the task is not complete'
                  WHEN x.xp_amount IS NULL THEN 'XP amount is missing'
                  WHEN x.xp_amount > t.max_xp THEN 'XP exceeds the task maximum' END AS reason
      FROM (SELECT DISTINCT * FROM xp) x
      LEFT JOIN a ON a.id = x.check_id
      LEFT JOIN tc ON tc.peer = a.peer AND tc.task = a.task
      LEFT JOIN tasks t ON t.title = a.task)
SELECT seq AS id, check_id, xp_amount FROM j WHERE reason IS NOT NULL
