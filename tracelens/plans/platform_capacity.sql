-- Machines, machines up and capacity up per platform of the current inventory.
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
                        CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST)
), inv AS (SELECT * FROM r WHERE next_time IS NULL)
SELECT platform_id, count(*) AS machines, count(*) FILTER (WHERE st = 0) AS machines_up,
       sum(cpus) FILTER (WHERE st = 0) AS cpus_up, sum(memory) FILTER (WHERE st = 0) AS memory_up
FROM inv GROUP BY platform_id
