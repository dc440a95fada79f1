-- Share of evicted tasks that ever appear in the lowest class seen in the log.
WITH t AS (
    SELECT job_id, task_index, bool_or(event_type = 2) AS evicted,
           bool_or(scheduling_class = (SELECT min(scheduling_class) FROM task_events)) AS low
    FROM task_events GROUP BY job_id, task_index
), c AS (
    SELECT (SELECT min(scheduling_class) FROM task_events) AS lowest_class,
           count(*) FILTER (WHERE evicted AND EXISTS (SELECT 1 FROM task_events WHERE scheduling_class IS NOT NULL)) AS evicted,
           count(*) FILTER (WHERE evicted AND low) AS evicted_lowest
    FROM t
)
SELECT CAST(lowest_class AS INTEGER) AS lowest_class, CAST(evicted AS BIGINT) AS evicted,
       CAST(evicted_lowest AS BIGINT) AS evicted_lowest,
       evicted_lowest / nullif(evicted, 0) AS share,
       CASE WHEN evicted_lowest / nullif(evicted, 0) > 0.5 THEN 'Yes'
            WHEN evicted_lowest / nullif(evicted, 0) <= 0.5 THEN 'No' END AS verdict
FROM c
