-- Connected groups of peers who passed each other, named after their first member.
WITH RECURSIVE passed AS (SELECT DISTINCT e.checking_peer AS a, c.peer AS b FROM p2p e JOIN checks c ON c.id = e.check_id
                          WHERE e.state = 'Success' AND e.checking_peer <> c.peer),
links AS (SELECT x.a, x.b FROM passed x JOIN passed y ON y.a = x.b AND y.b = x.a),
reach AS (SELECT a AS peer, a AS other FROM links UNION SELECT r.peer, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT peer, min(other) AS circle, count(*) AS members FROM reach GROUP BY peer
