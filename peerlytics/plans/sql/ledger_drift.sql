-- Pairs whose stored ledger points differ from the points the review log implies.
WITH s AS (SELECT checking_peer, checked_peer, sum(points_amount) AS sp
           FROM (SELECT DISTINCT * FROM transferred_points WHERE points_amount IS NOT NULL) GROUP BY ALL),
d AS (SELECT checking_peer, checked_peer, count(*) AS dp FROM (SELECT DISTINCT p.id AS p2p_id, p.checking_peer, c.peer AS checked_peer, 1 AS points_amount
FROM (SELECT DISTINCT * FROM p2p) p JOIN (SELECT DISTINCT id, peer FROM checks WHERE peer IS NOT NULL) c ON c.id = p.check_id
WHERE p.state = 'Start' AND p.checking_peer IS NOT NULL) GROUP BY ALL)
SELECT coalesce(s.checking_peer, d.checking_peer) AS checking_peer,
       coalesce(s.checked_peer, d.checked_peer) AS checked_peer,
       CAST(coalesce(sp, 0) AS BIGINT) AS stored_points, coalesce(dp, 0) AS derived_points
FROM s FULL JOIN d ON s.checking_peer = d.checking_peer AND s.checked_peer = d.checked_peer
WHERE coalesce(sp, 0) <> coalesce(dp, 0)
