-- Tasks by (smallest priority, smallest class).
WITH t AS (
    SELECT job_id, task_index, min(priority) AS priority, min(scheduling_class) AS scheduling_class
    FROM task_events GROUP BY job_id, task_index
)
SELECT priority, scheduling_class, count(*) AS tasks FROM t
WHERE scheduling_class IS NOT NULL GROUP BY priority, scheduling_class
