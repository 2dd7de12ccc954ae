-- The greatest block task that no block task names as its prerequisite.
WITH m AS (SELECT title, parent_task FROM tasks WHERE starts_with(title, $block))
SELECT $block AS block, max(title) AS title
FROM m WHERE title NOT IN (SELECT parent_task FROM m WHERE parent_task IS NOT NULL)
HAVING max(title) IS NOT NULL
