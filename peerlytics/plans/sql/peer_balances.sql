-- Net points per peer: earned as reviewer minus paid as reviewed peer.
WITH l AS (SELECT DISTINCT * FROM transferred_points WHERE points_amount IS NOT NULL),
s AS (SELECT checking_peer AS peer, points_amount AS amount FROM l
      UNION ALL
      SELECT checked_peer, -points_amount FROM l)
SELECT peer, CAST(sum(amount) AS INTEGER) AS points_change FROM s GROUP BY peer
