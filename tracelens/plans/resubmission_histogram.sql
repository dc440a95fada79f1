-- Tasks by number of distinct SUBMIT rows.
WITH d AS (SELECT DISTINCT * FROM task_events),
t AS (SELECT job_id, task_index, count(*) FILTER (WHERE event_type = 0) AS submits FROM d GROUP BY job_id, task_index)
SELECT submits, count(*) AS tasks FROM t GROUP BY submits
