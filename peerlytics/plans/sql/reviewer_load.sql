-- Review starts per day and reviewer, with the busiest reviewer's share of the day.
WITH loads AS (SELECT CAST(time AS DATE) AS day, checking_peer AS reviewer, count(*) AS review_starts
               FROM (SELECT DISTINCT * FROM p2p WHERE state = 'Start' AND checking_peer IS NOT NULL) GROUP BY ALL)
SELECT day, reviewer, review_starts,
       CAST(max(review_starts) OVER (PARTITION BY day) AS DOUBLE) / sum(review_starts) OVER (PARTITION BY day) AS busiest_share
FROM loads
