-- Events of verter that break the Start/verdict alternation when replayed per attempt in id order.
-- The replay is sequential: the current state is the latest accepted event by time, then id.
WITH RECURSIVE ev AS (
  SELECT id, check_id, state, time,
         coalesce(state IN ('Start', 'Success', 'Failure'), false) AS valid,
         coalesce(state = 'Start', false) AS is_start,
         row_number() OVER (PARTITION BY check_id ORDER BY id) AS rn
  FROM (SELECT DISTINCT * FROM verter)),
walk(check_id, rn, ok, cur_t, cur_s) AS (
  SELECT DISTINCT check_id, CAST(0 AS BIGINT), true, CAST(NULL AS TIMESTAMP), false FROM ev
  UNION ALL
  SELECT e.check_id, e.rn,
         e.valid AND e.is_start <> w.cur_s,
         CASE WHEN e.valid AND e.is_start <> w.cur_s AND (w.cur_t IS NULL OR e.time >= w.cur_t) THEN e.time ELSE w.cur_t END,
         CASE WHEN e.valid AND e.is_start <> w.cur_s AND (w.cur_t IS NULL OR e.time >= w.cur_t) THEN e.is_start ELSE w.cur_s END
  FROM walk w JOIN ev e ON e.check_id = w.check_id AND e.rn = w.rn + 1)
SELECT ev.id, ev.check_id, ev.state, ev.time FROM walk JOIN ev USING (check_id, rn) WHERE NOT walk.ok
