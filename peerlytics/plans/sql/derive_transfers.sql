-- One ledger row per review Start whose attempt exists with a peer.
SELECT DISTINCT p.id AS p2p_id, p.checking_peer, c.peer AS checked_peer, 1 AS points_amount
FROM (SELECT DISTINCT * FROM p2p) p JOIN (SELECT DISTINCT id, peer FROM checks WHERE peer IS NOT NULL) c ON c.id = p.check_id
WHERE p.state = 'Start' AND p.checking_peer IS NOT NULL
