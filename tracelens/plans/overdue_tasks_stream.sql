-- Submissions that no SCHEDULE or terminal event settled within five minutes.
WITH e AS (
    SELECT DISTINCT job_id, task_index, time_us, event_type FROM task_events WHERE time_us < 9223372036854775807
), s AS (
    SELECT * FROM e WHERE event_type = 0 AND time_us > 0
), c AS (
    SELECT s.job_id, s.task_index, s.time_us AS submit_us,
        min(e.time_us) FILTER (WHERE e.event_type = 1) AS scheduled_us,
        min(e.time_us) FILTER (WHERE e.event_type BETWEEN 2 AND 6 AND e.time_us > s.time_us) AS ended_us
    FROM s LEFT JOIN e ON e.job_id = s.job_id AND e.task_index = s.task_index AND e.time_us >= s.time_us
    GROUP BY s.job_id, s.task_index, s.time_us
)
SELECT job_id, task_index, submit_us, CASE WHEN scheduled_us <= coalesce(ended_us, scheduled_us) THEN scheduled_us END AS scheduled_us
FROM c WHERE coalesce(least(scheduled_us, ended_us), 9223372036854775807) > submit_us + 300000000
    AND (SELECT max(time_us) FROM e) > submit_us + 300000000
