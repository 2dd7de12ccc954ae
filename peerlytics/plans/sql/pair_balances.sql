-- Net points per ordered pair: earned reviewing minus the reverse; both directions, zeros kept.
WITH l AS (SELECT DISTINCT * FROM transferred_points WHERE points_amount IS NOT NULL),
s AS (SELECT checking_peer AS peer1, checked_peer AS peer2, points_amount AS amount FROM l
      UNION ALL
      SELECT checked_peer, checking_peer, -points_amount FROM l)
SELECT peer1, peer2, CAST(sum(amount) AS INTEGER) AS points_amount FROM s GROUP BY peer1, peer2
