-- CPU demand against the capacity that is left without each platform, at every moment of change.
WITH d AS (SELECT DISTINCT * FROM task_events),
z AS (SELECT max(time_us) AS horizon FROM task_events WHERE time_us < 9223372036854775807),
q AS (SELECT job_id, task_index, coalesce(max(cpu_request), 0) AS request FROM task_events GROUP BY job_id, task_index),
n AS (
    SELECT *, sum(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempt
    FROM d
), a AS (
    SELECT job_id, task_index, min(time_us) FILTER (WHERE event_type = 1) AS s,
        least(coalesce(min(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6), (SELECT horizon FROM z)), (SELECT horizon FROM z)) AS e
    FROM n WHERE attempt > 0 GROUP BY job_id, task_index, attempt
), e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), f AS (
    SELECT machine_id, time_us, lead(time_us) OVER w AS next_time,
        last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st,
        last_value(cpus IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpus,
        last_value(platform_id IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS platform_id
    FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                        CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST,
                        memory ASC NULLS FIRST, platform_id ASC NULLS FIRST)
), h AS (
    SELECT platform_id, st, coalesce(cpus, 0) AS cpus, time_us AS s, least(coalesce(next_time, (SELECT horizon FROM z)), (SELECT horizon FROM z)) AS e
    FROM f WHERE next_time IS NULL OR next_time <> time_us
), p AS (SELECT DISTINCT platform_id FROM h WHERE platform_id IS NOT NULL),
steps AS (
    SELECT p.platform_id, x.t, x.demand, x.rest FROM p, (
        SELECT s AS t, request AS demand, 0 AS rest FROM a JOIN q USING (job_id, task_index) WHERE s < e
        UNION ALL SELECT e, -request, 0 FROM a JOIN q USING (job_id, task_index) WHERE s < e
        UNION ALL SELECT 0, 0, 0) x
    UNION ALL
    SELECT p.platform_id, unnest([s, e]), 0, unnest([cpus, -cpus])
    FROM p JOIN h ON h.platform_id IS DISTINCT FROM p.platform_id WHERE h.st = 0 AND s < e
), m AS (SELECT platform_id, t, sum(demand) AS demand, sum(rest) AS rest FROM steps GROUP BY platform_id, t),
c AS (
    SELECT platform_id, coalesce(lead(t) OVER w, (SELECT horizon FROM z)) - t AS us, sum(demand) OVER w AS demand, sum(rest) OVER w AS rest
    FROM m WINDOW w AS (PARTITION BY platform_id ORDER BY t)
)
SELECT platform_id, coalesce(sum(us) FILTER (WHERE demand - rest > 1e-6), 0) / 1e6 AS short_seconds,
       min(rest - demand) AS lowest_spare, max(demand) AS peak_demand
FROM c WHERE us > 0 GROUP BY platform_id
