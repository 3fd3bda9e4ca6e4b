-- Sequential labels in order of first appearance (source_file, adt nulls last, jid), ties by value nulls first.
WITH v AS (
  SELECT 'jid' AS feature, jid AS value, source_file, adt, jid AS j FROM job_dump
  UNION ALL SELECT 'usr', usr, source_file, adt, jid FROM job_dump
  UNION ALL SELECT 'jnam', jnam, source_file, adt, jid FROM job_dump
  UNION ALL SELECT 'jobenv_req', cr_jobenv_req, source_file, adt, jid FROM job_dump
), f AS (
  SELECT feature, value,
         min(struct_pack(f := source_file, n := adt IS NULL, a := adt, j := j)) AS k
  FROM v GROUP BY feature, value
)
SELECT feature, value,
       feature || '_' || CAST(row_number() OVER (PARTITION BY feature ORDER BY k.f, k.n, k.a, k.j, value NULLS FIRST) - 1 AS VARCHAR) AS label
FROM f
