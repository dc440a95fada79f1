-- Rows per first broken rule; repeated valid samples beyond the first copy are 'repeat'.
WITH r AS (
    SELECT *, CASE
        WHEN start_us < 0 OR end_us < 0 OR start_us = 9223372036854775807 OR end_us = 9223372036854775807 THEN 'sentinel_time'
        WHEN end_us <= start_us THEN 'empty_interval'
        WHEN end_us - start_us > 300000000 THEN 'too_long'
        WHEN cpu_rate IS NULL OR canonical_memory IS NULL THEN 'missing_usage'
        WHEN coalesce(cpu_rate < 0 OR canonical_memory < 0 OR assigned_memory < 0 OR unmapped_page_cache < 0
              OR total_page_cache < 0 OR max_memory < 0 OR disk_io_time < 0 OR local_disk_usage < 0
              OR max_cpu_rate < 0 OR max_disk_io_time < 0 OR cycles_per_instruction < 0
              OR memory_accesses_per_instruction < 0 OR sample_portion < 0 OR sampled_cpu_usage < 0, false)
             THEN 'negative'
        END AS reason
    FROM task_usage
), v AS (
    SELECT (SELECT count(*) FROM r WHERE reason IS NULL) AS n,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (reason) FROM r WHERE reason IS NULL)) AS d
)
SELECT reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'valid', d FROM v WHERE d > 0
UNION ALL SELECT 'repeat', n - d FROM v WHERE n - d > 0
