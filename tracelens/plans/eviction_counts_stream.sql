-- Evictions and distinct machines per 300-second window, over the whole log.
SELECT time_us // 300000000 AS window_id, count(*) AS evictions, count(DISTINCT machine_id) AS machines
FROM task_events WHERE event_type = 2 AND time_us > 0 AND time_us < 9223372036854775807
GROUP BY 1
