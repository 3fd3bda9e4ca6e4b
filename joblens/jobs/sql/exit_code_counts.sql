-- Jobs per month and exit code over all published rows with an exit code.
SELECT regexp_replace(substr(adt, 3, 5), '-', '_') AS ym, ec, count(*) AS n_jobs
FROM job_release
WHERE ec IS NOT NULL
GROUP BY 1, 2
