-- Whether the recommended peer began a review of the recommending peer's attempt after the recommendation.
SELECT r.id, r.peer, r.recommended_peer,
       CASE WHEN t.time IS NULL THEN NULL ELSE EXISTS (
         SELECT 1 FROM p2p e JOIN checks c ON c.id = e.check_id
         WHERE e.state = 'Start' AND e.checking_peer = r.recommended_peer AND c.peer = r.peer AND e.time > t.time) END AS hit
FROM (SELECT DISTINCT * FROM recommendations) r
LEFT JOIN (SELECT DISTINCT * FROM recommendation_times) t ON t.recommendation_id = r.id
