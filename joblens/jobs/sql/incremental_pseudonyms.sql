-- The stored map plus new dump values numbered after the feature's map size in first-appearance order.
WITH v AS (
  SELECT 'jid' AS feature, jid AS value, source_file, adt, jid AS j FROM job_dump
  UNION ALL SELECT 'usr', usr, source_file, adt, jid FROM job_dump
  UNION ALL SELECT 'jnam', jnam, source_file, adt, jid FROM job_dump
  UNION ALL SELECT 'jobenv_req', cr_jobenv_req, source_file, adt, jid FROM job_dump
), f AS (
  SELECT feature, value,
         min(struct_pack(f := source_file, n := adt IS NULL, a := adt, j := j)) AS k
  FROM v GROUP BY feature, value
), n AS (
  SELECT * FROM f WHERE NOT EXISTS (
    SELECT 1 FROM prior_map p WHERE p.feature = f.feature AND p.value IS NOT DISTINCT FROM f.value)
), m AS (
  SELECT feature, count(*) AS size FROM prior_map GROUP BY feature
)
SELECT feature, value, label FROM prior_map
UNION ALL
SELECT n.feature, n.value,
       n.feature || '_' || CAST(coalesce(m.size, 0) + row_number() OVER (PARTITION BY n.feature ORDER BY n.k.f, n.k.n, n.k.a, n.k.j, n.value NULLS FIRST) - 1 AS VARCHAR)
FROM n LEFT JOIN m ON m.feature = n.feature
