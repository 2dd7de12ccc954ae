-- Time that two friends spent on campus together: overlapping stays of one peer are merged first.
WITH v AS (WITH e AS (SELECT DISTINCT id, peer, date, time, state FROM time_tracking WHERE state IN (1, 2)),
m AS (SELECT *, ((date - DATE '1970-01-01') * 86400 + CAST(split_part(time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(time, ':', 2) AS BIGINT) * 60 + CAST(split_part(time, ':', 3) AS BIGINT)) * 1000000 AS at
      FROM e),
n AS (SELECT *, min(CASE WHEN state = 2 THEN id END) OVER (PARTITION BY peer ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS exit_id FROM m),
visits AS (SELECT n.id, n.peer, n.date, n.time, n.exit_id, x.at - n.at AS duration_us
           FROM n LEFT JOIN m x ON x.id = n.exit_id WHERE n.state = 1)
SELECT * FROM visits),
stays AS (SELECT peer, epoch_us(date + CAST(time AS TIME)) AS s, epoch_us(date + CAST(time AS TIME)) + duration_us AS e FROM v WHERE duration_us > 0),
marked AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY peer ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM stays),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY peer ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM marked),
spans AS (SELECT peer, min(s) AS s, max(e) AS e FROM numbered GROUP BY peer, n),
pairs AS (SELECT DISTINCT least(peer1, peer2) AS peer1, greatest(peer1, peer2) AS peer2 FROM friends WHERE peer1 <> peer2)
SELECT peer1, peer2, CAST(sum(least(a.e, b.e) - greatest(a.s, b.s)) AS BIGINT) AS shared_us
FROM pairs JOIN spans a ON a.peer = peer1 JOIN spans b ON b.peer = peer2 AND b.s < a.e AND a.s < b.e GROUP BY peer1, peer2
