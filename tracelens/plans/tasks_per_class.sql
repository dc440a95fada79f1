-- Tasks (job, index) by smallest class.
SELECT scheduling_class, count(*) AS tasks
FROM (SELECT job_id, task_index, min(scheduling_class) AS scheduling_class FROM task_events
      WHERE scheduling_class IS NOT NULL GROUP BY job_id, task_index)
GROUP BY scheduling_class
