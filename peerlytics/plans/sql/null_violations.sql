-- Every NULL in a required column, one row per table, row and column.
SELECT DISTINCT 'peers' AS table_name, CAST(nickname AS VARCHAR) AS row_key, 'nickname' AS column_name FROM (SELECT DISTINCT * FROM peers) WHERE nickname IS NULL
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
