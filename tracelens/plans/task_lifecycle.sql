-- One summary row per task, from distinct rows.
WITH d AS (SELECT DISTINCT * FROM task_events),
t AS (
    SELECT job_id, task_index,
        count(*) FILTER (WHERE event_type = 0) AS submits,
        count(*) FILTER (WHERE event_type = 1) AS schedules,
        count(*) FILTER (WHERE event_type = 2) AS evictions,
        count(*) FILTER (WHERE event_type = 3) AS failures,
        count(*) FILTER (WHERE event_type = 5) AS kills,
        count(DISTINCT machine_id) AS machines,
        min(time_us) FILTER (WHERE event_type = 0) AS first_submit_us,
        max(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us,
        min(scheduling_class) AS scheduling_class
    FROM d GROUP BY job_id, task_index
), f AS (
    SELECT d.job_id, d.task_index, max(d.event_type) AS final_event
    FROM d JOIN t ON d.job_id = t.job_id AND d.task_index = t.task_index AND d.time_us = t.end_us
    WHERE d.event_type BETWEEN 2 AND 6 GROUP BY d.job_id, d.task_index
)
SELECT t.job_id, t.task_index, submits, schedules, evictions, failures, kills, machines, first_submit_us,
       end_us, f.final_event, scheduling_class
FROM t LEFT JOIN f ON f.job_id = t.job_id AND f.task_index = t.task_index
