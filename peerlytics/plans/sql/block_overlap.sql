-- Truncated percentages of all peers who started block 1, block 2, both and neither.
WITH roster AS (SELECT DISTINCT nickname AS peer FROM peers WHERE nickname IS NOT NULL),
fl AS (SELECT peer, bool_or(coalesce(starts_with(task, $block1), false)) AS s1,
                    bool_or(coalesce(starts_with(task, $block2), false)) AS s2
       FROM checks WHERE peer IS NOT NULL GROUP BY peer),
j AS (SELECT roster.peer, coalesce(fl.s1, false) AS s1, coalesce(fl.s2, false) AS s2 FROM roster LEFT JOIN fl USING (peer))
SELECT CAST(count(*) FILTER (WHERE s1) * 100 // nullif(count(*), 0) AS INTEGER) AS started_block1,
       CAST(count(*) FILTER (WHERE s2) * 100 // nullif(count(*), 0) AS INTEGER) AS started_block2,
       CAST(count(*) FILTER (WHERE s1 AND s2) * 100 // nullif(count(*), 0) AS INTEGER) AS started_both_blocks,
       CAST(count(*) FILTER (WHERE NOT s1 AND NOT s2) * 100 // nullif(count(*), 0) AS INTEGER) AS didnt_start_any_block
FROM j
