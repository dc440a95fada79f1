-- Requests that would have covered the peak usage of 95% of the tasks of each job template.
WITH n AS (
    SELECT job_id, logical_job_name FROM job_events WHERE logical_job_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY time_us, logical_job_name) = 1
), r AS (
    SELECT job_id, task_index, max(cpu_request) AS cpu, max(memory_request) AS memory, max(disk_request) AS disk
    FROM task_events GROUP BY ALL
), u AS (
    SELECT job_id, task_index, max(cpu_rate) AS cpu, max(canonical_memory) AS memory, max(local_disk_usage) AS disk
    FROM task_usage GROUP BY ALL
), t AS (
    SELECT 'cpu' AS resource, n.logical_job_name, r.cpu AS request, u.cpu AS peak
    FROM r JOIN u USING (job_id, task_index) JOIN n USING (job_id)
    UNION ALL
    SELECT 'memory', n.logical_job_name, r.memory, u.memory
    FROM r JOIN u USING (job_id, task_index) JOIN n USING (job_id)
    UNION ALL
    SELECT 'disk', n.logical_job_name, r.disk, u.disk
    FROM r JOIN u USING (job_id, task_index) JOIN n USING (job_id)
)
SELECT resource, logical_job_name, count(*) AS tasks, avg(request) AS mean_request,
    quantile_cont(peak, 0.95) AS suggested, quantile_cont(peak, 0.95) / nullif(avg(request), 0) AS ratio
FROM t WHERE request IS NOT NULL AND peak IS NOT NULL GROUP BY resource, logical_job_name
