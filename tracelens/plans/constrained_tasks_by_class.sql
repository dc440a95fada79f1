-- Share of tasks with placement constraints, per smallest class.
WITH t AS (
    SELECT job_id, task_index, min(scheduling_class) AS scheduling_class FROM task_events GROUP BY job_id, task_index
), k AS (SELECT DISTINCT job_id, task_index FROM task_constraints)
SELECT scheduling_class, count(*) AS tasks, count(k.job_id) AS constrained, count(k.job_id) / count(*) AS share
FROM t LEFT JOIN k ON k.job_id = t.job_id AND k.task_index = t.task_index
WHERE scheduling_class IS NOT NULL GROUP BY scheduling_class
