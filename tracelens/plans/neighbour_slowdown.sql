-- Cycles per instruction of each job's samples, alone on a machine and next to other jobs.
WITH d AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT * FROM task_usage WHERE start_us >= 0 AND start_us < end_us AND end_us < 9223372036854775807)
), shared AS (
    SELECT DISTINCT a.id FROM d a JOIN d b
      ON a.machine_id = b.machine_id AND a.job_id <> b.job_id AND a.start_us < b.end_us AND b.start_us < a.end_us
), s AS (
    SELECT job_id, cycles_per_instruction AS cpi, id IN (SELECT id FROM shared) AS near
    FROM d WHERE cycles_per_instruction IS NOT NULL
), j AS (
    SELECT job_id, count(*) AS samples, count(*) FILTER (WHERE near) AS shared_samples,
        avg(cpi) FILTER (WHERE NOT near) AS alone_cpi, avg(cpi) FILTER (WHERE near) AS shared_cpi
    FROM s GROUP BY job_id
)
SELECT *, shared_cpi / nullif(alone_cpi, 0) AS slowdown FROM j
