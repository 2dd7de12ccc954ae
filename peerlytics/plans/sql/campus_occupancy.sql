-- Most peers on campus at one moment of each day: tried at each midnight and at each entry.
WITH stays AS (SELECT peer, date + CAST(time AS TIME) AS s, date + CAST(time AS TIME) + to_microseconds(duration_us) AS e
               FROM (WITH e AS (SELECT DISTINCT id, peer, date, time, state FROM time_tracking WHERE state IN (1, 2)),
m AS (SELECT *, ((date - DATE '1970-01-01') * 86400 + CAST(split_part(time, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(time, ':', 2) AS BIGINT) * 60 + CAST(split_part(time, ':', 3) AS BIGINT)) * 1000000 AS at
      FROM e),
n AS (SELECT *, min(CASE WHEN state = 2 THEN id END) OVER (PARTITION BY peer ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS exit_id FROM m),
visits AS (SELECT n.id, n.peer, n.date, n.time, n.exit_id, x.at - n.at AS duration_us
           FROM n LEFT JOIN m x ON x.id = n.exit_id WHERE n.state = 1)
SELECT * FROM visits) WHERE duration_us > 0),
days AS (SELECT unnest(generate_series((SELECT min(CAST(s AS DATE)) FROM stays), (SELECT max(CAST(e AS DATE)) FROM stays), INTERVAL 1 DAY)) AS moment),
moments AS (SELECT CAST(moment AS TIMESTAMP) AS moment FROM days UNION SELECT s FROM stays),
present AS (SELECT m.moment, count(DISTINCT t.peer) AS n FROM moments m JOIN stays t ON t.s <= m.moment AND m.moment < t.e GROUP BY m.moment)
SELECT CAST(moment AS DATE) AS day, max(n) AS peak_peers, arg_min(moment, (-n, moment)) AS peak_time FROM present GROUP BY day
