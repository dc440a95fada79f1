-- Jobs by power-of-two bucket of distinct task count.
WITH j AS (SELECT job_id, count(DISTINCT task_index) AS n FROM task_events GROUP BY job_id)
SELECT CAST(length(bin(n)) AS INTEGER) AS bucket, count(*) AS jobs, CAST(sum(n) AS BIGINT) AS tasks FROM j GROUP BY 1
