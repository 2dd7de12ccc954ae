-- Latest valid grader state per attempt: greatest time, then greatest id.
SELECT check_id, state FROM (SELECT check_id, state, row_number() OVER (PARTITION BY check_id ORDER BY time DESC, id DESC) AS rn FROM verter WHERE state IN ('Start', 'Success', 'Failure')) WHERE rn = 1
