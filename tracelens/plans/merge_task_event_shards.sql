-- Distinct rows of the task log and the valid new shard lines.
WITH parsed AS (
WITH l AS (
        SELECT shard, line_no, line, string_split(line, ',') AS p FROM shard_lines WHERE starts_with(shard, 'task_events/')
    ), v AS (
        SELECT * FROM l WHERE line <> '' AND len(p) = 13
          AND (p[1] = '' OR (regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL))
          AND p[1] <> ''
          AND (p[2] = '' OR (regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL))
          AND (p[3] = '' OR (regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL))
          AND p[3] <> ''
          AND (p[4] = '' OR (regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL))
          AND p[4] <> ''
          AND (p[5] = '' OR (regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL))
          AND (p[6] = '' OR (regexp_full_match(p[6], '-?[0-9]+') AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL))
          AND p[6] <> ''
          AND (p[8] = '' OR (regexp_full_match(p[8], '-?[0-9]+') AND TRY_CAST(p[8] AS INTEGER) IS NOT NULL))
          AND (p[9] = '' OR (regexp_full_match(p[9], '-?[0-9]+') AND TRY_CAST(p[9] AS INTEGER) IS NOT NULL))
          AND (p[10] = '' OR (regexp_full_match(p[10], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(p[10] AS DOUBLE) IS NOT NULL))
          AND (p[11] = '' OR (regexp_full_match(p[11], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(p[11] AS DOUBLE) IS NOT NULL))
          AND (p[12] = '' OR (regexp_full_match(p[12], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(p[12] AS DOUBLE) IS NOT NULL))
          AND (p[13] = '' OR (regexp_full_match(p[13], '-?[0-9]+') AND TRY_CAST(p[13] AS INTEGER) IS NOT NULL))
    )
    SELECT shard, line_no,
           CASE WHEN p[1] <> '' THEN TRY_CAST(p[1] AS BIGINT) END AS time_us,
           CASE WHEN p[2] <> '' THEN TRY_CAST(p[2] AS INTEGER) END AS missing_info,
           CASE WHEN p[3] <> '' THEN TRY_CAST(p[3] AS BIGINT) END AS job_id,
           CASE WHEN p[4] <> '' THEN TRY_CAST(p[4] AS INTEGER) END AS task_index,
           CASE WHEN p[5] <> '' THEN TRY_CAST(p[5] AS BIGINT) END AS machine_id,
           CASE WHEN p[6] <> '' THEN TRY_CAST(p[6] AS INTEGER) END AS event_type,
           CASE WHEN p[7] <> '' THEN p[7] END AS user_name,
           CASE WHEN p[8] <> '' THEN TRY_CAST(p[8] AS INTEGER) END AS scheduling_class,
           CASE WHEN p[9] <> '' THEN TRY_CAST(p[9] AS INTEGER) END AS priority,
           CASE WHEN p[10] <> '' THEN TRY_CAST(p[10] AS DOUBLE) END AS cpu_request,
           CASE WHEN p[11] <> '' THEN TRY_CAST(p[11] AS DOUBLE) END AS memory_request,
           CASE WHEN p[12] <> '' THEN TRY_CAST(p[12] AS DOUBLE) END AS disk_request,
           CASE WHEN p[13] <> '' THEN TRY_CAST(p[13] AS INTEGER) END AS different_machines
    FROM v
)
SELECT DISTINCT * FROM (
    SELECT time_us, missing_info, job_id, task_index, machine_id, event_type, user_name, scheduling_class, priority, cpu_request, memory_request, disk_request, different_machines FROM task_events
    UNION ALL
    SELECT time_us, missing_info, job_id, task_index, machine_id, event_type, user_name, scheduling_class, priority, cpu_request, memory_request, disk_request, different_machines FROM parsed
)
