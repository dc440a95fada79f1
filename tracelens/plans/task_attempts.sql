-- Attempts: one per SCHEDULE row, ended by the first terminal row before the next SCHEDULE.
WITH d AS (SELECT DISTINCT * FROM task_events),
n AS (
    SELECT *, sum(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempt
    FROM d
), a AS (
    SELECT job_id, task_index, attempt,
        min(time_us) FILTER (WHERE event_type = 1) AS start_us,
        arg_min(machine_id, time_us) FILTER (WHERE event_type = 1) AS machine_id,
        min(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us
    FROM n WHERE attempt > 0 GROUP BY job_id, task_index, attempt
), o AS (
    SELECT n.job_id, n.task_index, n.attempt, min(n.event_type) AS outcome
    FROM n JOIN a ON n.job_id = a.job_id AND n.task_index = a.task_index AND n.attempt = a.attempt AND n.time_us = a.end_us
    WHERE n.event_type BETWEEN 2 AND 6 GROUP BY n.job_id, n.task_index, n.attempt
)
SELECT a.job_id, a.task_index, CAST(a.attempt AS INTEGER) AS attempt, a.machine_id, a.start_us, a.end_us, o.outcome
FROM a LEFT JOIN o ON o.job_id = a.job_id AND o.task_index = a.task_index AND o.attempt = a.attempt
