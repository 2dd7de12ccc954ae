-- Whether each peer with attempts attempted any task whose title starts with the block prefix.
SELECT peer, bool_or(coalesce(starts_with(task, $block), false)) AS started
FROM checks WHERE peer IS NOT NULL GROUP BY peer
