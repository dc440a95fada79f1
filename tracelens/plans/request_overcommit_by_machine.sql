-- Peak CPU requested by running attempts per machine against its largest capacity.
WITH d AS (SELECT DISTINCT * FROM task_events),
n AS (
    SELECT *, sum(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY job_id, task_index ORDER BY time_us, event_type, machine_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempt
    FROM d
), a AS (
    SELECT job_id, task_index, attempt,
        min(time_us) FILTER (WHERE event_type = 1) AS start_us,
        arg_min(machine_id, time_us) FILTER (WHERE event_type = 1) AS machine_id,
        arg_min(cpu_request, time_us) FILTER (WHERE event_type = 1) AS req,
        min(time_us) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_us
    FROM n WHERE attempt > 0 GROUP BY job_id, task_index, attempt
), att AS (
    SELECT machine_id, start_us, CASE WHEN end_us < 9223372036854775807 THEN end_us END AS end_us,
           coalesce(req, 0) AS req
    FROM a WHERE machine_id IS NOT NULL AND start_us < 9223372036854775807
), att2 AS (SELECT * FROM att WHERE end_us IS NULL OR end_us > start_us),
steps AS (
    SELECT machine_id, start_us AS t, req AS d FROM att2
    UNION ALL SELECT machine_id, end_us, -req FROM att2 WHERE end_us IS NOT NULL
), pt AS (SELECT machine_id, t, sum(d) AS d FROM steps GROUP BY machine_id, t),
h AS (SELECT max(time_us) AS horizon FROM task_events WHERE time_us < 9223372036854775807),
c AS (
    SELECT machine_id, t,
        sum(d) OVER (PARTITION BY machine_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS committed,
        coalesce(lead(t) OVER (PARTITION BY machine_id ORDER BY t), greatest((SELECT horizon FROM h), t)) - t AS length_us
    FROM pt
), cap AS (SELECT machine_id, max(cpus) AS capacity FROM machine_events GROUP BY machine_id),
m AS (
    SELECT c.machine_id, max(committed) AS peak, any_value(cap.capacity) AS capacity,
           sum(CASE WHEN committed > cap.capacity + 1e-9 THEN length_us ELSE 0 END) AS over_us
    FROM c LEFT JOIN cap ON cap.machine_id = c.machine_id GROUP BY c.machine_id
)
SELECT m.machine_id, k.attempts, m.peak AS peak_committed_cpu, m.capacity,
       CASE WHEN m.capacity > 0 THEN m.peak / m.capacity END AS peak_ratio,
       CASE WHEN m.capacity IS NOT NULL THEN m.over_us / 1e6 END AS over_capacity_s
FROM m JOIN (SELECT machine_id, count(*) AS attempts FROM att2 GROUP BY machine_id) k ON k.machine_id = m.machine_id
