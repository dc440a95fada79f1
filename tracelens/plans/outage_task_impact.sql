-- Task attempts hit by each machine outage, and what became of them.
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
), o AS (
    SELECT machine_id, min(start_us) AS down_us, next_add_us AS up_us
    FROM s WHERE st = 1 AND next_add_us IS NOT NULL
    GROUP BY machine_id, next_add_us HAVING next_add_us > min(start_us)
), n AS (
    SELECT *, sum(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempt
    FROM (SELECT DISTINCT * FROM task_events)
), a AS (
    SELECT job_id, task_index, attempt,
        min(time_us) FILTER (WHERE event_type = 1) AS start_us,
        max(machine_id) FILTER (WHERE event_type = 1) AS machine_id,
        min(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us
    FROM n WHERE attempt > 0 GROUP BY job_id, task_index, attempt
), h AS (
    SELECT o.machine_id, o.down_us, a.end_us, a.end_us <= o.up_us AS stopped,
        b.start_us AS next_us, b.machine_id AS next_machine
    FROM o JOIN a ON a.machine_id = o.machine_id AND a.start_us < o.down_us AND (a.end_us IS NULL OR a.end_us >= o.down_us)
    LEFT JOIN a b ON b.job_id = a.job_id AND b.task_index = a.task_index AND b.attempt = a.attempt + 1
)
SELECT o.machine_id, o.down_us, o.up_us,
    count(h.machine_id) AS hit,
    count(*) FILTER (WHERE h.stopped) AS stopped,
    count(*) FILTER (WHERE h.stopped AND h.next_us IS NOT NULL) AS resumed,
    count(*) FILTER (WHERE h.stopped AND h.next_machine <> h.machine_id) AS moved,
    avg((h.next_us - h.end_us) / 1e6) FILTER (WHERE h.stopped) AS mean_wait_s
FROM o LEFT JOIN h ON h.machine_id = o.machine_id AND h.down_us = o.down_us
GROUP BY o.machine_id, o.down_us, o.up_us
