-- Distinct samples overlapping a machine's down periods.
WITH e AS (
    SELECT DISTINCT * FROM machine_events WHERE time_us <> 9223372036854775807
), r AS (
    SELECT machine_id, time_us, lead(time_us) OVER w AS next_time,
        last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
    FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY time_us,
                        CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END, cpus ASC NULLS FIRST)
), v AS (
    SELECT machine_id, time_us AS d_from, lead(time_us) OVER (PARTITION BY machine_id ORDER BY time_us) AS d_to, st
    FROM r WHERE next_time IS NULL OR next_time <> time_us
), down AS (SELECT machine_id, d_from, coalesce(d_to, 9223372036854775807) AS d_to FROM v WHERE st = 1),
u AS (SELECT DISTINCT * FROM task_usage WHERE start_us >= 0 AND end_us > start_us AND end_us < 9223372036854775807),
p AS (
    SELECT u.*, least(u.end_us, d.d_to) - greatest(u.start_us, d.d_from) AS ov
    FROM u JOIN down d ON d.machine_id = u.machine_id
    WHERE least(u.end_us, d.d_to) - greatest(u.start_us, d.d_from) > 0
), per_row AS (
    SELECT machine_id, sum(ov) AS ov FROM p
    GROUP BY start_us, end_us, job_id, task_index, machine_id, cpu_rate, canonical_memory, assigned_memory,
             unmapped_page_cache, total_page_cache, max_memory, disk_io_time, local_disk_usage, max_cpu_rate,
             max_disk_io_time, cycles_per_instruction, memory_accesses_per_instruction, sample_portion,
             aggregation_type, sampled_cpu_usage
)
SELECT machine_id, count(*) AS samples, sum(ov / 1e6) AS overlap_s FROM per_row GROUP BY machine_id
