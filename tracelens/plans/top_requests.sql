-- Per resource, the 100 task-event rows with the largest request.
WITH r AS (
    SELECT 'cpu' AS resource, job_id, task_index, cpu_request AS request FROM task_events WHERE cpu_request IS NOT NULL
    UNION ALL
    SELECT 'memory', job_id, task_index, memory_request FROM task_events WHERE memory_request IS NOT NULL
    UNION ALL
    SELECT 'disk', job_id, task_index, disk_request FROM task_events WHERE disk_request IS NOT NULL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY resource ORDER BY request DESC, job_id, task_index) AS rank FROM r
)
SELECT resource, CAST(rank AS INTEGER) AS rank, job_id, task_index, request FROM k WHERE rank <= 100
