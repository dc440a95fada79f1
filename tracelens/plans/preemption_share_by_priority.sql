-- Evictions preceded within 60 s on the same machine by a higher-priority scheduling.
WITH r AS (
    SELECT * FROM task_events WHERE machine_id IS NOT NULL AND time_us > 0 AND time_us < 9223372036854775807
), ev AS (
    SELECT DISTINCT time_us, job_id, task_index, machine_id, event_type, priority FROM r WHERE event_type = 2
), f AS (
    SELECT ev.*, EXISTS (
        SELECT 1 FROM r s WHERE s.event_type = 1 AND s.machine_id = ev.machine_id
          AND s.time_us <= ev.time_us AND s.time_us >= ev.time_us - 60000000 AND s.priority > ev.priority
    ) AS pre
    FROM ev
)
SELECT priority, count(*) AS evictions, count(*) FILTER (WHERE pre) AS preempted,
       (count(*) FILTER (WHERE pre)) / count(*) AS share
FROM f GROUP BY priority
