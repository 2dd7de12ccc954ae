-- The attempt that counts per (peer, task): latest date, then greatest id.
SELECT peer, task, id AS check_id FROM (SELECT peer, task, id, row_number() OVER (PARTITION BY peer, task ORDER BY date DESC, id DESC) AS rn FROM checks WHERE peer IS NOT NULL AND task IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
