-- Unweighted mean of per-job co-location shares.
WITH p AS (SELECT DISTINCT job_id, task_index, machine_id FROM task_usage),
m AS (SELECT job_id, machine_id, count(*) AS n FROM p GROUP BY job_id, machine_id),
j AS (SELECT job_id, max(n) / sum(n) AS share FROM m GROUP BY job_id HAVING sum(n) > 1)
SELECT count(*) AS jobs, avg(share) AS mean_share,
       CASE WHEN avg(share) > 0.5 THEN 'Yes' WHEN avg(share) <= 0.5 THEN 'No' END AS verdict
FROM j
