-- Per month, a 50-bin equal-width histogram of whole-minute durations.
WITH v AS (
  SELECT regexp_replace(substr(adt, 3, 5), '-', '_') AS ym, CAST(trunc(duration / 60) AS BIGINT) AS d FROM job_release WHERE duration IS NOT NULL
), r AS (
  SELECT ym, CASE WHEN min(d) = max(d) THEN CAST(min(d) AS DOUBLE) - 0.5 ELSE CAST(min(d) AS DOUBLE) END AS lo,
             CASE WHEN min(d) = max(d) THEN CAST(max(d) AS DOUBLE) + 0.5 ELSE CAST(max(d) AS DOUBLE) END AS hi
  FROM v GROUP BY ym
), g AS (
  SELECT r.ym, b.bin, r.lo + b.bin * (r.hi - r.lo) / 50 AS bin_lo,
         CASE WHEN b.bin = 49 THEN r.hi ELSE r.lo + (b.bin + 1) * (r.hi - r.lo) / 50 END AS bin_hi, r.lo, r.hi
  FROM r, range(0, 50) b(bin)
)
SELECT g.ym, CAST(g.bin AS BIGINT) AS bin, g.bin_lo, g.bin_hi,
       count(v.d) AS n_jobs
FROM g LEFT JOIN v ON v.ym = g.ym AND (v.d - g.lo) * 50 >= g.bin * (g.hi - g.lo) AND ((v.d - g.lo) * 50 < (g.bin + 1) * (g.hi - g.lo) OR (g.bin = 49 AND v.d = g.hi))
GROUP BY 1, 2, 3, 4
