-- Review and grader events whose state is not one of the three labels.
SELECT DISTINCT 'p2p' AS table_name, id, state FROM p2p WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
UNION ALL
SELECT DISTINCT 'verter' AS table_name, id, state FROM verter WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
