-- Versions of each machine's state and capacity with validity intervals.
WITH e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), r AS (
    SELECT machine_id, time_us, lead(time_us) OVER w AS next_time,
        last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
        last_value(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpus,
        last_value(memory IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS memory,
        last_value(platform_id IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS platform_id
    FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                        CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST,
                        memory ASC NULLS FIRST, platform_id ASC NULLS FIRST)
)
SELECT machine_id, time_us AS valid_from_us,
       lead(time_us) OVER (PARTITION BY machine_id ORDER BY time_us) AS valid_to_us,
       CASE st WHEN 0 THEN 'up' WHEN 1 THEN 'down' END AS state, cpus, memory, platform_id
FROM r WHERE next_time IS NULL OR next_time <> time_us
