-- Entries on the given day whose stay lasted strictly more than 24 hours.
WITH e AS (SELECT DISTINCT id, peer, date, time, state FROM time_tracking WHERE state IN (1, 2)),
m AS (SELECT *, ((date - DATE '1970-01-01') * 86400 + CAST(split_part(time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(time, ':', 2) AS BIGINT) * 60 + CAST(split_part(time, ':', 3) AS BIGINT)) * 1000000 AS at
      FROM e),
n AS (SELECT *, min(CASE WHEN state = 2 THEN id END) OVER (PARTITION BY peer ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS exit_id FROM m),
visits AS (SELECT n.id, n.peer, n.date, n.time, n.exit_id, x.at - n.at AS duration_us
           FROM n LEFT JOIN m x ON x.id = n.exit_id WHERE n.state = 1)
SELECT peer, id FROM visits WHERE date = $day AND duration_us > 86400000000
