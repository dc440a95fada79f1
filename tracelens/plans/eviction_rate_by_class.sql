-- Share of tasks ever evicted, per smallest class.
WITH t AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class, bool_or(event_type = 2) AS evicted
    FROM task_events GROUP BY job_id, task_index
)
SELECT scheduling_class, count(*) AS tasks, count(*) FILTER (WHERE evicted) AS evicted,
       (count(*) FILTER (WHERE evicted)) / count(*) AS rate
FROM t WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
