-- Power-band jobs per whole-minute duration.
SELECT CAST(trunc(duration / 60) AS BIGINT) AS dur_min, count(*) AS n_jobs
FROM job_release
WHERE nnuma <> 0 AND minpcon / nnuma > 10 AND minpcon / nnuma < 300 AND avgpcon / nnuma > 10 AND avgpcon / nnuma < 300 AND maxpcon / nnuma > 10 AND maxpcon / nnuma < 300 AND NOT isnan(minpcon / nnuma) AND NOT isnan(avgpcon / nnuma) AND NOT isnan(maxpcon / nnuma)
GROUP BY 1
