-- Tasks, machines and the densest machine of each job.
WITH p AS (SELECT DISTINCT job_id, task_index, machine_id FROM task_usage),
m AS (SELECT job_id, machine_id, count(*) AS n FROM p GROUP BY job_id, machine_id)
SELECT t.job_id, t.tasks, m2.machines, m2.max_tasks_per_machine
FROM (SELECT job_id, count(DISTINCT task_index) AS tasks FROM task_usage GROUP BY job_id) t
JOIN (SELECT job_id, count(*) AS machines, max(n) AS max_tasks_per_machine FROM m GROUP BY job_id) m2
  ON t.job_id = m2.job_id
