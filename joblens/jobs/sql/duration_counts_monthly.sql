-- Jobs per month and whole-minute duration (truncated toward zero).
SELECT regexp_replace(substr(adt, 3, 5), '-', '_') AS ym, CAST(trunc(duration / 60) AS BIGINT) AS dur_min, count(*) AS n_jobs
FROM job_release
WHERE duration IS NOT NULL
GROUP BY 1, 2
