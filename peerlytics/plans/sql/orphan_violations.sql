-- References to a peer, task or attempt that does not exist.
SELECT DISTINCT 'tasks' AS table_name, CAST(title AS VARCHAR) AS row_key, 'parent_task' AS column_name, CAST(parent_task AS VARCHAR) AS value FROM tasks WHERE parent_task IS NOT NULL AND parent_task NOT IN (SELECT title FROM tasks WHERE title IS NOT NULL)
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
