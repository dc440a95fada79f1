-- CPU- and memory-seconds per user over distinct in-trace samples.
WITH u AS (
    SELECT DISTINCT * FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
), owner AS (
    SELECT job_id, task_index, min(user_name) AS user_name FROM task_events e
    WHERE user_name IS NOT NULL AND time_us = (
        SELECT min(time_us) FROM task_events x
        WHERE x.job_id = e.job_id AND x.task_index = e.task_index AND x.user_name IS NOT NULL)
    GROUP BY job_id, task_index
)
SELECT o.user_name, count(DISTINCT (u.job_id, u.task_index)) AS tasks, count(DISTINCT u.job_id) AS jobs,
       sum(u.cpu_rate * (u.end_us - u.start_us) / 1e6) AS cpu_seconds,
       sum(u.canonical_memory * (u.end_us - u.start_us) / 1e6) AS memory_seconds
FROM u LEFT JOIN owner o ON o.job_id = u.job_id AND o.task_index = u.task_index
GROUP BY o.user_name
