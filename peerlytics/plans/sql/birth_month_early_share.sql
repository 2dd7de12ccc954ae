-- Per month, the truncated share of birth-month entries made before noon.
WITH e AS (SELECT DISTINCT * FROM time_tracking WHERE state = 1),
p AS (SELECT DISTINCT nickname, birthday FROM peers WHERE birthday IS NOT NULL),
m AS (SELECT e.time, month(e.date) AS mo FROM e JOIN p ON p.nickname = e.peer WHERE month(e.date) = month(p.birthday))
SELECT rpad(strftime(make_date(2000, mo, 1), '%B'), 9, ' ') AS month,
       CAST(count(*) FILTER (WHERE time < '12:00:00') * 100 // count(*) AS INTEGER) AS early_entries
FROM m GROUP BY mo
