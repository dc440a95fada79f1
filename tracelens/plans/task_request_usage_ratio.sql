-- Largest requests against mean usage per task present in both logs.
WITH r AS (
    SELECT job_id, task_index, max(cpu_request) AS cpu_request, max(memory_request) AS memory_request
    FROM task_events GROUP BY job_id, task_index
), u AS (
    SELECT job_id, task_index, avg(cpu_rate) AS mean_cpu, avg(canonical_memory) AS mean_memory
    FROM task_usage GROUP BY job_id, task_index
)
SELECT r.job_id, r.task_index, cpu_request, mean_cpu, mean_cpu / nullif(cpu_request, 0) AS cpu_ratio,
       memory_request, mean_memory, mean_memory / nullif(memory_request, 0) AS memory_ratio
FROM r JOIN u ON r.job_id = u.job_id AND r.task_index = u.task_index
