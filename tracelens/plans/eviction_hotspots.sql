-- The 100 machines with the most distinct eviction rows.
WITH d AS (SELECT DISTINCT * FROM task_events WHERE machine_id IS NOT NULL AND event_type IN (1, 2)),
m AS (
    SELECT machine_id, count(*) FILTER (WHERE event_type = 1) AS schedules,
           count(*) FILTER (WHERE event_type = 2) AS evictions
    FROM d GROUP BY machine_id HAVING count(*) FILTER (WHERE event_type = 2) > 0
), r AS (SELECT *, row_number() OVER (ORDER BY evictions DESC, machine_id) AS rank FROM m)
SELECT CAST(rank AS INTEGER) AS rank, machine_id, schedules, evictions, evictions / nullif(schedules, 0) AS rate
FROM r WHERE rank <= 100
