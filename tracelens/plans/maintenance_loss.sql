-- CPU-seconds lost to outages over CPU-seconds available.
WITH e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), s AS (
    SELECT machine_id, time_us AS start_us,
        coalesce(lead(time_us) OVER w, (SELECT max(time_us) FROM e)) AS end_us,
        last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
        last_value(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS capacity,
        min(CASE WHEN event_type = 0 THEN time_us END)
            OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_add_us
    FROM e
    WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                 CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST)
), t AS (
    SELECT coalesce(sum(capacity * (end_us - start_us) / 1e6) FILTER (WHERE st = 1 AND next_add_us IS NOT NULL), 0) AS lost,
           coalesce(sum(capacity * (end_us - start_us) / 1e6) FILTER (WHERE st = 0), 0) AS up
    FROM s WHERE capacity IS NOT NULL
)
SELECT lost AS lost_cpu_seconds, lost + up AS total_cpu_seconds, lost / nullif(lost + up, 0) AS share FROM t
