-- Jobs by their smallest non-null scheduling class.
SELECT scheduling_class, count(*) AS jobs
FROM (SELECT job_id, min(scheduling_class) AS scheduling_class FROM job_events
      WHERE scheduling_class IS NOT NULL GROUP BY job_id)
GROUP BY scheduling_class
