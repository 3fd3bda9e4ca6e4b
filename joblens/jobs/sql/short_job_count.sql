-- Power-band jobs shorter than an hour, and all power-band jobs.
SELECT count(*) FILTER (WHERE CAST(trunc(duration / 60) AS BIGINT) < 60) AS short_jobs,
       count(*) AS band_jobs
FROM job_release
WHERE nnuma <> 0 AND minpcon / nnuma > 10 AND minpcon / nnuma < 300 AND avgpcon / nnuma > 10 AND avgpcon / nnuma < 300 AND maxpcon / nnuma > 10 AND maxpcon / nnuma < 300 AND NOT isnan(minpcon / nnuma) AND NOT isnan(avgpcon / nnuma) AND NOT isnan(maxpcon / nnuma)
