-- Tasks, evicted tasks and distinct eviction rows per smallest priority.
WITH d AS (SELECT DISTINCT * FROM task_events),
t AS (
    SELECT job_id, task_index, min(priority) AS priority, count(*) FILTER (WHERE event_type = 2) AS evictions
    FROM d GROUP BY job_id, task_index
)
SELECT priority, count(*) AS tasks, count(*) FILTER (WHERE evictions > 0) AS evicted,
       CAST(sum(evictions) AS BIGINT) AS evictions, (count(*) FILTER (WHERE evictions > 0)) / count(*) AS rate
FROM t GROUP BY priority
