-- Peers with at least n entries strictly before time of day t.
SELECT peer FROM (SELECT DISTINCT * FROM time_tracking)
WHERE state = 1 AND time < $t GROUP BY peer HAVING count(*) >= $n
