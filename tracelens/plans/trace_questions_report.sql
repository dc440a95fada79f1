-- The enabled trace questions as figures with verdicts.
WITH t AS (
    SELECT job_id, task_index, bool_or(event_type = 2) AS evicted,
           bool_or(scheduling_class = (SELECT min(scheduling_class) FROM task_events)) AS low
    FROM task_events GROUP BY job_id, task_index
), q4 AS (
    SELECT 'q4' AS question, (count(*) FILTER (WHERE evicted AND low)) / nullif(count(*) FILTER (WHERE evicted), 0) AS value FROM t
), p AS (SELECT DISTINCT job_id, task_index, machine_id FROM task_usage),
m AS (SELECT job_id, machine_id, count(*) AS n FROM p GROUP BY job_id, machine_id),
j AS (SELECT job_id, max(n) / sum(n) AS share FROM m GROUP BY job_id HAVING sum(n) > 1),
q5 AS (SELECT 'q5' AS question, avg(share) AS value FROM j),
req AS (
    SELECT 'cpu' AS resource, job_id, task_index, cpu_request AS v FROM task_events WHERE cpu_request IS NOT NULL
    UNION ALL SELECT 'memory', job_id, task_index, memory_request FROM task_events WHERE memory_request IS NOT NULL
    UNION ALL SELECT 'disk', job_id, task_index, disk_request FROM task_events WHERE disk_request IS NOT NULL
), top_req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource ORDER BY v DESC, job_id, task_index) AS rk FROM req)
    WHERE rk <= 100
), mu AS (
    SELECT job_id, task_index, avg(cpu_rate) AS cpu, avg(canonical_memory) AS memory, avg(local_disk_usage) AS disk
    FROM task_usage GROUP BY job_id, task_index
), use AS (
    SELECT 'cpu' AS resource, job_id, task_index, cpu AS v FROM mu WHERE cpu IS NOT NULL
    UNION ALL SELECT 'memory', job_id, task_index, memory FROM mu WHERE memory IS NOT NULL
    UNION ALL SELECT 'disk', job_id, task_index, disk FROM mu WHERE disk IS NOT NULL
), top_use AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource ORDER BY v DESC, job_id, task_index) AS rk FROM use)
    WHERE rk <= 100
), names AS (SELECT unnest(['cpu', 'memory', 'disk']) AS resource),
q6 AS (
    SELECT 'q6_' || n.resource AS question,
        (SELECT count(*) FROM top_req r WHERE r.resource = n.resource AND EXISTS (
            SELECT 1 FROM top_use u WHERE u.resource = r.resource AND u.job_id = r.job_id AND u.task_index = r.task_index))
        / nullif((SELECT count(*) FROM top_use u WHERE u.resource = n.resource), 0) AS value
    FROM names n
), a AS (SELECT * FROM q4 UNION ALL SELECT * FROM q5 UNION ALL SELECT * FROM q6)
SELECT question, value, CASE WHEN value > 0.5 THEN 'Yes' WHEN value <= 0.5 THEN 'No' END AS verdict FROM a
