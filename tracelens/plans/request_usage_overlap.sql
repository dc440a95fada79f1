-- Top request rows whose task is a top consumer, over the number of top consumers.
WITH req AS (
    SELECT 'cpu' AS resource, job_id, task_index, cpu_request AS v FROM task_events WHERE cpu_request IS NOT NULL
    UNION ALL SELECT 'memory', job_id, task_index, memory_request FROM task_events WHERE memory_request IS NOT NULL
    UNION ALL SELECT 'disk', job_id, task_index, disk_request FROM task_events WHERE disk_request IS NOT NULL
), top_req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource ORDER BY v DESC, job_id, task_index) AS rk FROM req)
    WHERE rk <= 100
), m AS (
    SELECT job_id, task_index, avg(cpu_rate) AS cpu, avg(canonical_memory) AS memory, avg(local_disk_usage) AS disk
    FROM task_usage GROUP BY job_id, task_index
), use AS (
    SELECT 'cpu' AS resource, job_id, task_index, cpu AS v FROM m WHERE cpu IS NOT NULL
    UNION ALL SELECT 'memory', job_id, task_index, memory FROM m WHERE memory IS NOT NULL
    UNION ALL SELECT 'disk', job_id, task_index, disk FROM m WHERE disk IS NOT NULL
), top_use AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource ORDER BY v DESC, job_id, task_index) AS rk FROM use)
    WHERE rk <= 100
), names AS (SELECT unnest(['cpu', 'memory', 'disk']) AS resource),
c AS (
    SELECT n.resource,
        (SELECT count(*) FROM top_req r WHERE r.resource = n.resource AND EXISTS (
            SELECT 1 FROM top_use u WHERE u.resource = r.resource AND u.job_id = r.job_id AND u.task_index = r.task_index)) AS matched,
        (SELECT count(*) FROM top_use u WHERE u.resource = n.resource) AS consumers
    FROM names n
)
SELECT resource, matched, consumers, matched / nullif(consumers, 0) AS coverage,
       CASE WHEN matched / nullif(consumers, 0) > 0.5 THEN 'Yes' WHEN matched / nullif(consumers, 0) <= 0.5 THEN 'No' END AS verdict
FROM c
