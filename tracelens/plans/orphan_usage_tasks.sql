-- Tasks with usage samples but no task event.
SELECT job_id, task_index, count(*) AS samples FROM task_usage u
WHERE NOT EXISTS (SELECT 1 FROM task_events e WHERE e.job_id = u.job_id AND e.task_index = u.task_index)
GROUP BY job_id, task_index
