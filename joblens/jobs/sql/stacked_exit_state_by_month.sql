-- Dense month x category grid of power-band counts with totals and stack offsets.
WITH b AS (SELECT regexp_replace(substr(adt, 3, 5), '-', '_') AS ym, exit_state AS hue FROM job_release WHERE nnuma <> 0 AND minpcon / nnuma > 10 AND minpcon / nnuma < 300 AND avgpcon / nnuma > 10 AND avgpcon / nnuma < 300 AND maxpcon / nnuma > 10 AND maxpcon / nnuma < 300 AND NOT isnan(minpcon / nnuma) AND NOT isnan(avgpcon / nnuma) AND NOT isnan(maxpcon / nnuma)),
c AS (SELECT ym, hue, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT m.ym, k.hue FROM (SELECT DISTINCT ym FROM b) m, (SELECT DISTINCT hue FROM b) k),
d AS (SELECT g.ym, g.hue, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (ym, hue))
SELECT ym, hue AS exit_state, n AS n_jobs,
       CAST(sum(n) OVER (PARTITION BY hue) AS BIGINT) AS total,
       CAST(coalesce(sum(n) OVER (PARTITION BY ym ORDER BY hue ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
FROM d
