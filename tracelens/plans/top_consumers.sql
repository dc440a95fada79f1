-- Per resource, the 100 tasks with the largest mean usage over their samples.
WITH m AS (
    SELECT job_id, task_index, avg(cpu_rate) AS cpu, avg(canonical_memory) AS memory, avg(local_disk_usage) AS disk
    FROM task_usage GROUP BY job_id, task_index
), r AS (
    SELECT 'cpu' AS resource, job_id, task_index, cpu AS mean_usage FROM m WHERE cpu IS NOT NULL
    UNION ALL SELECT 'memory', job_id, task_index, memory FROM m WHERE memory IS NOT NULL
    UNION ALL SELECT 'disk', job_id, task_index, disk FROM m WHERE disk IS NOT NULL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY resource ORDER BY mean_usage DESC, job_id, task_index) AS rank FROM r
)
SELECT resource, CAST(rank AS INTEGER) AS rank, job_id, task_index, mean_usage FROM k WHERE rank <= 100
