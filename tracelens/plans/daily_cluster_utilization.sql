-- Mean CPU in use and mean CPU capacity up per day, from day-split time integrals.
WITH u AS (
    SELECT start_us, end_us, cpu_rate, unnest(range(start_us // 86400000000, (end_us - 1) // 86400000000 + 1)) AS day
    FROM task_usage
    WHERE cpu_rate IS NOT NULL AND start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
), used AS (
    SELECT day, sum(cpu_rate * (least(end_us, (day + 1) * 86400000000) - greatest(start_us, day * 86400000000)))
                / 86400000000 AS cpu_used
    FROM u GROUP BY day
), e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), s AS (
    SELECT machine_id, time_us AS start_us,
        coalesce(lead(time_us) OVER w, (SELECT max(time_us) FROM e)) AS end_us,
        last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
        last_value(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS capacity
    FROM e
    WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                 CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST)
), up AS (
    SELECT start_us, end_us, capacity, unnest(range(start_us // 86400000000, (end_us - 1) // 86400000000 + 1)) AS day
    FROM s WHERE st = 0 AND capacity IS NOT NULL AND start_us >= 0 AND end_us > start_us
      AND end_us < 9223372036854775807
), online AS (
    SELECT day, sum(capacity * (least(end_us, (day + 1) * 86400000000) - greatest(start_us, day * 86400000000)))
                / 86400000000 AS cpus_up
    FROM up GROUP BY day
)
SELECT coalesce(used.day, online.day) AS day, coalesce(cpu_used, 0) AS cpu_used, coalesce(cpus_up, 0) AS cpus_up,
       cpu_used / nullif(cpus_up, 0) AS utilization
FROM used FULL JOIN online ON used.day = online.day
