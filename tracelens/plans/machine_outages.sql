-- Offline periods of machines that later came back.
WITH e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), s AS (
    SELECT machine_id, time_us AS start_us,
        last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
        min(CASE WHEN event_type = 0 THEN time_us END)
            OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_add_us
    FROM e
    WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                 CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST)
)
SELECT machine_id, min(start_us) AS down_us, next_add_us AS up_us, next_add_us - min(start_us) AS duration_us
FROM s WHERE st = 1 AND next_add_us IS NOT NULL
GROUP BY machine_id, next_add_us HAVING next_add_us - min(start_us) > 0
