-- Final event mix of tasks per smallest class.
WITH d AS (SELECT DISTINCT * FROM task_events),
t AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class,
           max(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us
    FROM d GROUP BY job_id, task_index
), f AS (
    SELECT t.job_id, t.task_index, t.scheduling_class,
        (SELECT max(event_type) FROM d WHERE d.job_id = t.job_id AND d.task_index = t.task_index
           AND d.time_us = t.end_us AND d.event_type BETWEEN 2 AND 6) AS final_event
    FROM t WHERE t.scheduling_class IS NOT NULL
), m AS (SELECT scheduling_class, final_event, count(*) AS tasks FROM f GROUP BY scheduling_class, final_event)
SELECT scheduling_class, final_event, tasks, tasks / sum(tasks) OVER (PARTITION BY scheduling_class) AS share FROM m
