-- Per job with several distinct placements, the share on its most used machine.
WITH p AS (SELECT DISTINCT job_id, task_index, machine_id FROM task_usage),
m AS (SELECT job_id, machine_id, count(*) AS n FROM p GROUP BY job_id, machine_id)
SELECT job_id, sum(n)::BIGINT AS placements, max(n) AS on_top_machine, max(n) / sum(n) AS share
FROM m GROUP BY job_id HAVING sum(n) > 1
