SELECT run_id, local_date,
  ['domingo', 'martes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado'][isodow(local_date)] AS feed_day
FROM (SELECT run_id, CAST(timezone('America/Argentina/Buenos_Aires', started_at) AS DATE) AS local_date
      FROM job_runs)
