-- Award requests judged in seq order against the stored tables.
WITH r AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
g AS (SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1),
la AS (SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1),
tc AS (SELECT la.peer, la.task, coalesce(r.state = 'Success', false) AND (g.state IS NULL OR g.state = 'Success') AS completed FROM la LEFT JOIN r ON r.check_id = la.check_id LEFT JOIN g ON g.check_id = la.check_id),
req AS (SELECT w.seq, w.peer, w.task, w.rate, la.check_id, t.max_xp, t.title IS NOT NULL AS known
        FROM xp_awards w LEFT JOIN la ON la.peer = w.peer AND la.task = w.task LEFT JOIN tasks t ON t.title = w.task),
amt AS (SELECT *, CASE WHEN check_id IS NOT NULL AND known
                       THEN CAST(round_even(max_xp * CAST(CAST(rate AS FLOAT) AS DOUBLE), 0) AS INTEGER) END AS xp_amount
        FROM req),
base AS (SELECT amt.*, CASE WHEN check_id IS NULL THEN 'no attempt of the peer at the task'
                            WHEN NOT known THEN 'unknown task'
                            WHEN rate IS NULL THEN 'rate is missing'
                            WHEN NOT coalesce(tc.completed, false) THEN 'latest attempt at the task is not complete'
                            WHEN xp_amount IS NULL THEN 'XP amount is missing'
                            WHEN xp_amount > max_xp THEN 'XP exceeds the task maximum'
                            WHEN check_id IN (SELECT check_id FROM xp) THEN 'attempt already holds XP' END AS reason0
         FROM amt LEFT JOIN tc ON tc.peer = amt.peer AND tc.task = amt.task),
first AS (SELECT check_id, min(seq) AS s FROM base WHERE reason0 IS NULL GROUP BY check_id),
judged AS (SELECT base.seq, base.check_id, base.xp_amount,
                  coalesce(reason0, CASE WHEN base.seq <> first.s THEN 'attempt already credited by an earlier request' END) AS reason
           FROM base LEFT JOIN first ON first.check_id = base.check_id)
SELECT seq, check_id, xp_amount, reason IS NULL AS accepted, reason FROM judged
