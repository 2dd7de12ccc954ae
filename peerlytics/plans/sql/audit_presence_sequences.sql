-- Turnstile events that repeat the peer's previous accepted state when replayed in id order.
WITH RECURSIVE ev AS (
  SELECT id, peer, date, time, state, row_number() OVER (PARTITION BY peer ORDER BY id) AS rn
  FROM (SELECT DISTINCT * FROM time_tracking)),
walk(peer, rn, ok, prev) AS (
  SELECT DISTINCT peer, CAST(0 AS BIGINT), true, CAST(NULL AS INTEGER) FROM ev
  UNION ALL
  SELECT e.peer, e.rn,
         e.state IS NOT NULL AND (w.prev IS NULL OR e.state <> w.prev),
         CASE WHEN e.state IS NOT NULL AND (w.prev IS NULL OR e.state <> w.prev) THEN e.state ELSE w.prev END
  FROM walk w JOIN ev e ON e.peer = w.peer AND e.rn = w.rn + 1)
SELECT ev.id, ev.peer, ev.date, ev.time, ev.state FROM walk JOIN ev USING (peer, rn) WHERE NOT walk.ok
