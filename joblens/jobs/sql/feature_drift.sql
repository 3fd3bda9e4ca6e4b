WITH jobs AS (
  SELECT split, CASE WHEN split = 'test' THEN regexp_replace(adt[3:7], '-', '_') END AS ym,
    usr, jnam, jobenv_req, pclass, exit_state FROM job_release
), numbers AS (
  SELECT split, CASE WHEN split = 'test' THEN regexp_replace(adt[3:7], '-', '_') END AS ym,
    CAST(COLUMNS(* EXCLUDE (jid, usr, jnam, adt, qdt, schedsdt, deldt, sdt, edt, jobenv_req, pclass, embedding, exit_state, split)) AS DOUBLE)
  FROM job_release
), texts AS (UNPIVOT jobs ON COLUMNS(* EXCLUDE (split, ym)) INTO NAME column_name VALUE value),
cells AS (UNPIVOT numbers ON COLUMNS(* EXCLUDE (split, ym)) INTO NAME column_name VALUE value),
months AS (SELECT DISTINCT ym FROM jobs WHERE ym IS NOT NULL),
names AS (SELECT DISTINCT column_name FROM (SELECT column_name FROM texts UNION ALL SELECT column_name FROM cells)),
points AS (
  SELECT m.ym, column_name, value, count(*) FILTER (WHERE split = 'train') AS t, count(*) FILTER (WHERE split = 'test' AND c.ym = m.ym) AS n
  FROM cells c CROSS JOIN months m GROUP BY ALL
), sums AS (
  SELECT *, sum(t) OVER (PARTITION BY ym, column_name ORDER BY value) / nullif(sum(t) OVER (PARTITION BY ym, column_name), 0) AS ft,
    sum(n) OVER (PARTITION BY ym, column_name ORDER BY value) / nullif(sum(n) OVER (PARTITION BY ym, column_name), 0) AS fn FROM points
), shares AS (
  SELECT m.ym, column_name, value, count(*) FILTER (WHERE split = 'train') AS t, count(*) FILTER (WHERE split = 'test' AND c.ym = m.ym) AS n
  FROM texts c CROSS JOIN months m GROUP BY ALL
), totals AS (SELECT *, sum(t) OVER (PARTITION BY ym, column_name) AS nt, sum(n) OVER (PARTITION BY ym, column_name) AS nn FROM shares),
drifts AS (
  SELECT ym, column_name, sum(n)::BIGINT AS n_values, max(abs(ft - fn)) AS drift FROM sums GROUP BY ALL
  UNION ALL
  SELECT ym, column_name, sum(n)::BIGINT, sum(abs(t / nullif(nt, 0) - n / nullif(nn, 0))) / 2 FROM totals GROUP BY ALL
)
SELECT ym, column_name, coalesce(n_values, 0) AS n_values, drift FROM months CROSS JOIN names LEFT JOIN drifts USING (ym, column_name)
