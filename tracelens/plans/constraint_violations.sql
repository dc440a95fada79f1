-- Placements failing at least one of the task's constraints in force at scheduling time.
WITH p AS (
    SELECT DISTINCT job_id, task_index, time_us, machine_id FROM task_events
    WHERE event_type = 1 AND machine_id IS NOT NULL AND time_us < 9223372036854775807
), c AS (SELECT DISTINCT * FROM task_constraints),
pc AS (
    SELECT p.*, (SELECT max(c.time_us) FROM c WHERE c.job_id = p.job_id AND c.task_index = p.task_index
                   AND c.time_us <= p.time_us) AS c_time
    FROM p
), chk AS (
    SELECT pc.job_id, pc.task_index, pc.time_us, pc.machine_id, c.comparison_operator AS op,
           c.attribute_name AS name, c.attribute_value AS want
    FROM pc JOIN c ON c.job_id = pc.job_id AND c.task_index = pc.task_index AND c.time_us = pc.c_time
), r AS (
    SELECT chk.job_id, chk.task_index, chk.time_us, chk.machine_id, chk.op, chk.name, chk.want,
           a.attribute_deleted, a.attribute_value AS have,
           row_number() OVER (PARTITION BY chk.job_id, chk.task_index, chk.time_us, chk.machine_id, chk.op, chk.name, chk.want
                              ORDER BY a.time_us DESC, a.attribute_deleted DESC, a.attribute_value DESC NULLS LAST) AS rn
    FROM chk JOIN machine_attributes a ON a.machine_id = chk.machine_id AND a.attribute_name = chk.name
        AND a.time_us <= chk.time_us
), s AS (SELECT * FROM r WHERE rn = 1 AND attribute_deleted <> 1),
e AS (
    SELECT chk.*, s.have, s.job_id IS NOT NULL AS present
    FROM chk LEFT JOIN s ON s.job_id = chk.job_id AND s.task_index = chk.task_index AND s.time_us = chk.time_us
        AND s.machine_id = chk.machine_id AND s.op = chk.op AND s.name = chk.name AND s.want IS NOT DISTINCT FROM chk.want
)
SELECT job_id, task_index, time_us, machine_id, count(*) AS violated FROM e
WHERE NOT coalesce(CASE op
    WHEN 0 THEN CASE WHEN want IS NULL THEN NOT present ELSE present AND have IS NOT DISTINCT FROM want END
    WHEN 1 THEN CASE WHEN want IS NULL THEN present ELSE NOT present OR have IS DISTINCT FROM want END
    WHEN 2 THEN present AND regexp_full_match(have, '-?[0-9]+') AND regexp_full_match(want, '-?[0-9]+')
                AND CAST(have AS HUGEINT) < CAST(want AS HUGEINT)
    WHEN 3 THEN present AND regexp_full_match(have, '-?[0-9]+') AND regexp_full_match(want, '-?[0-9]+')
                AND CAST(have AS HUGEINT) > CAST(want AS HUGEINT)
    END, false)
GROUP BY job_id, task_index, time_us, machine_id
