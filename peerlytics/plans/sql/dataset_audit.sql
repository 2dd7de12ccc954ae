-- Violations per table, rule and column.
WITH nv AS (SELECT DISTINCT 'peers' AS table_name, CAST(nickname AS VARCHAR) AS row_key, 'nickname' AS column_name FROM (SELECT DISTINCT * FROM peers) WHERE nickname IS NULL
UNION ALL
SELECT DISTINCT 'tasks' AS table_name, CAST(title AS VARCHAR) AS row_key, 'title' AS column_name FROM (SELECT DISTINCT * FROM tasks) WHERE title IS NULL
UNION ALL
SELECT DISTINCT 'tasks' AS table_name, CAST(title AS VARCHAR) AS row_key, 'max_xp' AS column_name FROM (SELECT DISTINCT * FROM tasks) WHERE max_xp IS NULL
UNION ALL
SELECT DISTINCT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM checks) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer' AS column_name FROM (SELECT DISTINCT * FROM checks) WHERE peer IS NULL
UNION ALL
SELECT DISTINCT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'task' AS column_name FROM (SELECT DISTINCT * FROM checks) WHERE task IS NULL
UNION ALL
SELECT DISTINCT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'date' AS column_name FROM (SELECT DISTINCT * FROM checks) WHERE date IS NULL
UNION ALL
SELECT DISTINCT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM p2p) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'check_id' AS column_name FROM (SELECT DISTINCT * FROM p2p) WHERE check_id IS NULL
UNION ALL
SELECT DISTINCT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'checking_peer' AS column_name FROM (SELECT DISTINCT * FROM p2p) WHERE checking_peer IS NULL
UNION ALL
SELECT DISTINCT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'state' AS column_name FROM (SELECT DISTINCT * FROM p2p) WHERE state IS NULL
UNION ALL
SELECT DISTINCT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'time' AS column_name FROM (SELECT DISTINCT * FROM p2p) WHERE time IS NULL
UNION ALL
SELECT DISTINCT 'verter' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM verter) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'verter' AS table_name, CAST(id AS VARCHAR) AS row_key, 'check_id' AS column_name FROM (SELECT DISTINCT * FROM verter) WHERE check_id IS NULL
UNION ALL
SELECT DISTINCT 'verter' AS table_name, CAST(id AS VARCHAR) AS row_key, 'state' AS column_name FROM (SELECT DISTINCT * FROM verter) WHERE state IS NULL
UNION ALL
SELECT DISTINCT 'verter' AS table_name, CAST(id AS VARCHAR) AS row_key, 'time' AS column_name FROM (SELECT DISTINCT * FROM verter) WHERE time IS NULL
UNION ALL
SELECT DISTINCT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM transferred_points) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'checking_peer' AS column_name FROM (SELECT DISTINCT * FROM transferred_points) WHERE checking_peer IS NULL
UNION ALL
SELECT DISTINCT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'checked_peer' AS column_name FROM (SELECT DISTINCT * FROM transferred_points) WHERE checked_peer IS NULL
UNION ALL
SELECT DISTINCT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'points_amount' AS column_name FROM (SELECT DISTINCT * FROM transferred_points) WHERE points_amount IS NULL
UNION ALL
SELECT DISTINCT 'friends' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM friends) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'friends' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer1' AS column_name FROM (SELECT DISTINCT * FROM friends) WHERE peer1 IS NULL
UNION ALL
SELECT DISTINCT 'friends' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer2' AS column_name FROM (SELECT DISTINCT * FROM friends) WHERE peer2 IS NULL
UNION ALL
SELECT DISTINCT 'recommendations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM recommendations) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'recommendations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer' AS column_name FROM (SELECT DISTINCT * FROM recommendations) WHERE peer IS NULL
UNION ALL
SELECT DISTINCT 'recommendations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'recommended_peer' AS column_name FROM (SELECT DISTINCT * FROM recommendations) WHERE recommended_peer IS NULL
UNION ALL
SELECT DISTINCT 'xp' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM xp) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'xp' AS table_name, CAST(id AS VARCHAR) AS row_key, 'check_id' AS column_name FROM (SELECT DISTINCT * FROM xp) WHERE check_id IS NULL
UNION ALL
SELECT DISTINCT 'xp' AS table_name, CAST(id AS VARCHAR) AS row_key, 'xp_amount' AS column_name FROM (SELECT DISTINCT * FROM xp) WHERE xp_amount IS NULL
UNION ALL
SELECT DISTINCT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name FROM (SELECT DISTINCT * FROM time_tracking) WHERE id IS NULL
UNION ALL
SELECT DISTINCT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer' AS column_name FROM (SELECT DISTINCT * FROM time_tracking) WHERE peer IS NULL
UNION ALL
SELECT DISTINCT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'date' AS column_name FROM (SELECT DISTINCT * FROM time_tracking) WHERE date IS NULL
UNION ALL
SELECT DISTINCT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'time' AS column_name FROM (SELECT DISTINCT * FROM time_tracking) WHERE time IS NULL
UNION ALL
SELECT DISTINCT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'state' AS column_name FROM (SELECT DISTINCT * FROM time_tracking) WHERE state IS NULL
),
kv AS (SELECT 'peers' AS table_name, 'nickname' AS column_name, CAST(nickname AS VARCHAR) AS key_value, count(*) AS row_count FROM peers WHERE nickname IS NOT NULL GROUP BY nickname HAVING count(*) >= 2
UNION ALL
SELECT 'tasks' AS table_name, 'title' AS column_name, CAST(title AS VARCHAR) AS key_value, count(*) AS row_count FROM tasks WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
UNION ALL
SELECT 'checks' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM checks WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'p2p' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM p2p WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'verter' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM verter WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'transferred_points' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM transferred_points WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'friends' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM friends WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'recommendations' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM recommendations WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'xp' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM xp WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'xp' AS table_name, 'check_id' AS column_name, CAST(check_id AS VARCHAR) AS key_value, count(*) AS row_count FROM xp WHERE check_id IS NOT NULL GROUP BY check_id HAVING count(*) >= 2
UNION ALL
SELECT 'time_tracking' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM time_tracking WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
),
ov AS (SELECT DISTINCT 'tasks' AS table_name, CAST(title AS VARCHAR) AS row_key, 'parent_task' AS column_name, CAST(parent_task AS VARCHAR) AS value FROM tasks WHERE parent_task IS NOT NULL AND parent_task NOT IN (SELECT title FROM tasks WHERE title IS NOT NULL)
UNION ALL
SELECT DISTINCT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer' AS column_name, CAST(peer AS VARCHAR) AS value FROM checks WHERE peer IS NOT NULL AND peer NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'checks' AS table_name, CAST(id AS VARCHAR) AS row_key, 'task' AS column_name, CAST(task AS VARCHAR) AS value FROM checks WHERE task IS NOT NULL AND task NOT IN (SELECT title FROM tasks WHERE title IS NOT NULL)
UNION ALL
SELECT DISTINCT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'check_id' AS column_name, CAST(check_id AS VARCHAR) AS value FROM p2p WHERE check_id IS NOT NULL AND check_id NOT IN (SELECT id FROM checks WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'p2p' AS table_name, CAST(id AS VARCHAR) AS row_key, 'checking_peer' AS column_name, CAST(checking_peer AS VARCHAR) AS value FROM p2p WHERE checking_peer IS NOT NULL AND checking_peer NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'verter' AS table_name, CAST(id AS VARCHAR) AS row_key, 'check_id' AS column_name, CAST(check_id AS VARCHAR) AS value FROM verter WHERE check_id IS NOT NULL AND check_id NOT IN (SELECT id FROM checks WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'checking_peer' AS column_name, CAST(checking_peer AS VARCHAR) AS value FROM transferred_points WHERE checking_peer IS NOT NULL AND checking_peer NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'transferred_points' AS table_name, CAST(id AS VARCHAR) AS row_key, 'checked_peer' AS column_name, CAST(checked_peer AS VARCHAR) AS value FROM transferred_points WHERE checked_peer IS NOT NULL AND checked_peer NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'friends' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer1' AS column_name, CAST(peer1 AS VARCHAR) AS value FROM friends WHERE peer1 IS NOT NULL AND peer1 NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'friends' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer2' AS column_name, CAST(peer2 AS VARCHAR) AS value FROM friends WHERE peer2 IS NOT NULL AND peer2 NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'recommendations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer' AS column_name, CAST(peer AS VARCHAR) AS value FROM recommendations WHERE peer IS NOT NULL AND peer NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'recommendations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'recommended_peer' AS column_name, CAST(recommended_peer AS VARCHAR) AS value FROM recommendations WHERE recommended_peer IS NOT NULL AND recommended_peer NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
UNION ALL
SELECT DISTINCT 'xp' AS table_name, CAST(id AS VARCHAR) AS row_key, 'check_id' AS column_name, CAST(check_id AS VARCHAR) AS value FROM xp WHERE check_id IS NOT NULL AND check_id NOT IN (SELECT id FROM checks WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'time_tracking' AS table_name, CAST(id AS VARCHAR) AS row_key, 'peer' AS column_name, CAST(peer AS VARCHAR) AS value FROM time_tracking WHERE peer IS NOT NULL AND peer NOT IN (SELECT nickname FROM peers WHERE nickname IS NOT NULL)
),
dv AS (SELECT DISTINCT 'p2p' AS table_name, id, state FROM p2p WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure')
UNION ALL
SELECT DISTINCT 'verter' AS table_name, id, state FROM verter WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure'))
SELECT table_name, 'null' AS rule, column_name, count(*) AS violations FROM nv GROUP BY ALL
UNION ALL SELECT table_name, 'key', column_name, count(*) FROM kv GROUP BY ALL
UNION ALL SELECT table_name, 'orphan', column_name, count(*) FROM ov GROUP BY ALL
UNION ALL SELECT table_name, 'domain', 'state', count(*) FROM dv GROUP BY ALL
