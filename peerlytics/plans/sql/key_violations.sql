-- Key values held by two or more rows, exact repeats included.
SELECT 'peers' AS table_name, 'nickname' AS column_name, CAST(nickname AS VARCHAR) AS key_value, count(*) AS row_count FROM peers WHERE nickname IS NOT NULL GROUP BY nickname HAVING count(*) >= 2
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
