-- Eviction rates in peak and other cells, and the load/eviction correlation, per resource.
WITH s AS (
    SELECT machine_id, start_us, end_us, cpu_rate, canonical_memory, local_disk_usage,
           unnest(range(start_us // 300000000, (end_us - 1) // 300000000 + 1)) AS window_id
    FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807
), p AS (
    SELECT *, least(end_us, (window_id + 1) * 300000000) - greatest(start_us, window_id * 300000000) AS ov FROM s
), load AS (
    SELECT 'cpu' AS resource, machine_id, window_id, sum(cpu_rate * ov) / 300000000 AS load
    FROM p WHERE cpu_rate IS NOT NULL GROUP BY machine_id, window_id
    UNION ALL
    SELECT 'memory', machine_id, window_id, sum(canonical_memory * ov) / 300000000
    FROM p WHERE canonical_memory IS NOT NULL GROUP BY machine_id, window_id
    UNION ALL
    SELECT 'disk', machine_id, window_id, sum(local_disk_usage * ov) / 300000000
    FROM p WHERE local_disk_usage IS NOT NULL GROUP BY machine_id, window_id
), peaks AS (
    SELECT resource, machine_id, window_id, load,
           load > quantile_cont(load, 0.95) OVER (PARTITION BY resource, machine_id) AS is_peak
    FROM load
), ev AS (
    SELECT machine_id, time_us // 300000000 AS window_id, count(*) AS n FROM task_events
    WHERE event_type = 2 AND machine_id IS NOT NULL AND time_us < 9223372036854775807
    GROUP BY 1, 2
), c AS (
    SELECT p.*, CAST(coalesce(ev.n, 0) AS DOUBLE) AS e FROM peaks p
    LEFT JOIN ev ON ev.machine_id = p.machine_id AND ev.window_id = p.window_id
), a AS (
    SELECT resource, count(*) AS cells, count(*) FILTER (WHERE is_peak) AS peak_cells,
           CAST(sum(e) AS BIGINT) AS evictions, CAST(coalesce(sum(e) FILTER (WHERE is_peak), 0) AS BIGINT) AS peak_evictions,
           covar_pop(load, e) AS cv, stddev_pop(load) AS sl, stddev_pop(e) AS se
    FROM c GROUP BY resource
)
SELECT resource, cells, peak_cells, evictions, peak_evictions,
       peak_evictions / nullif(peak_cells, 0) AS peak_rate,
       (evictions - peak_evictions) / nullif(cells - peak_cells, 0) AS offpeak_rate,
       cv / nullif(sl * se, 0) AS pearson
FROM a
