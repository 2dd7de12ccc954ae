-- Block overlap percentages for every ordered pair of listed blocks.
WITH roster AS (SELECT DISTINCT nickname AS peer FROM peers WHERE nickname IS NOT NULL),
b AS (SELECT DISTINCT block FROM (VALUES $blocks) v(block)),
st AS (SELECT b.block, roster.peer,
              coalesce(bool_or(coalesce(starts_with(c.task, b.block), false)), false) AS s
       FROM b CROSS JOIN roster LEFT JOIN checks c ON c.peer = roster.peer
       GROUP BY b.block, roster.peer)
SELECT x.block AS block1, y.block AS block2,
       CAST(count(*) FILTER (WHERE x.s) * 100 // nullif(count(*), 0) AS INTEGER) AS started_block1,
       CAST(count(*) FILTER (WHERE y.s) * 100 // nullif(count(*), 0) AS INTEGER) AS started_block2,
       CAST(count(*) FILTER (WHERE x.s AND y.s) * 100 // nullif(count(*), 0) AS INTEGER) AS started_both_blocks,
       CAST(count(*) FILTER (WHERE NOT x.s AND NOT y.s) * 100 // nullif(count(*), 0) AS INTEGER) AS didnt_start_any_block
FROM st x JOIN st y ON x.peer = y.peer
GROUP BY x.block, y.block
