-- Jobs reported with two or more distinct classes.
SELECT job_id, count(DISTINCT scheduling_class) AS classes,
       min(scheduling_class) AS min_class, max(scheduling_class) AS max_class
FROM job_events GROUP BY job_id HAVING count(DISTINCT scheduling_class) >= 2
