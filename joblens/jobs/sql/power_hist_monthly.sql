-- Power-band jobs per month, series and whole watt of per-node power.
WITH b AS (SELECT * FROM job_release WHERE nnuma <> 0 AND minpcon / nnuma > 10 AND minpcon / nnuma < 300 AND avgpcon / nnuma > 10 AND avgpcon / nnuma < 300 AND maxpcon / nnuma > 10 AND maxpcon / nnuma < 300 AND NOT isnan(minpcon / nnuma) AND NOT isnan(avgpcon / nnuma) AND NOT isnan(maxpcon / nnuma)),
s AS (
  SELECT regexp_replace(substr(adt, 3, 5), '-', '_') AS ym, 'nminpcon' AS series, CAST(floor(minpcon / nnuma) AS BIGINT) AS watt FROM b
  UNION ALL SELECT regexp_replace(substr(adt, 3, 5), '-', '_'), 'navgpcon', CAST(floor(avgpcon / nnuma) AS BIGINT) FROM b
  UNION ALL SELECT regexp_replace(substr(adt, 3, 5), '-', '_'), 'nmaxpcon', CAST(floor(maxpcon / nnuma) AS BIGINT) FROM b
)
SELECT ym, series, watt, count(*) AS n_jobs FROM s GROUP BY 1, 2, 3
