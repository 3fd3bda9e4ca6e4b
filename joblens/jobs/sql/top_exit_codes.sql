-- Per month, the nine most frequent exit codes and an Others row.
WITH c AS (
  SELECT regexp_replace(substr(adt, 3, 5), '-', '_') AS ym, ec, count(*) AS n FROM job_release WHERE ec IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ym ORDER BY n DESC, ec ASC) AS rk FROM c
)
SELECT ym, CAST(ec AS VARCHAR) AS exit_code, n AS n_jobs FROM r WHERE rk <= 9
UNION ALL
SELECT ym, 'Others', CAST(coalesce(sum(n) FILTER (WHERE rk > 9), 0) AS BIGINT) FROM r GROUP BY ym
