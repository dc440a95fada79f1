-- Peak against mean CPU rate per task.
SELECT job_id, task_index, count(*) AS samples, avg(max_cpu_rate / cpu_rate) AS burstiness, max(max_cpu_rate) AS peak
FROM task_usage WHERE max_cpu_rate IS NOT NULL AND cpu_rate > 0 GROUP BY job_id, task_index
