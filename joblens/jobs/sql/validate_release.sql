-- Violations per check of the published table (its schema is as documented).
WITH mt AS (SELECT max(adt) AS m FROM job_release WHERE split = 'train'),
t AS (
  SELECT usr, jnam, jobenv_req, count(DISTINCT embedding) AS v, count(*) AS n
  FROM job_release GROUP BY usr, jnam, jobenv_req
)
SELECT 'schema' AS "check", CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'nulls', count(*) FILTER (WHERE jid IS NULL OR cnumr IS NULL OR cnumat IS NULL OR cnumut IS NULL
  OR nnumr IS NULL OR adt IS NULL OR ec IS NULL OR elpl IS NULL OR sdt IS NULL OR edt IS NULL OR nnuma IS NULL
  OR idle_time_ave IS NULL OR nnumu IS NULL OR perf1 IS NULL OR perf2 IS NULL OR perf3 IS NULL OR perf4 IS NULL
  OR perf5 IS NULL OR perf6 IS NULL OR mszl IS NULL OR pri IS NULL OR econ IS NULL OR avgpcon IS NULL
  OR minpcon IS NULL OR maxpcon IS NULL OR msza IS NULL OR mmszu IS NULL OR freq_req IS NULL OR freq_alloc IS NULL
  OR flops IS NULL OR mbwidth IS NULL OR opint IS NULL OR pclass IS NULL OR embedding IS NULL
  OR exit_state IS NULL OR duration IS NULL OR split IS NULL) FROM job_release
UNION ALL SELECT 'embedding', count(*) FILTER (WHERE coalesce(len(embedding), -1) <> 384) FROM job_release
UNION ALL SELECT 'pclass', count(*) FILTER (WHERE pclass IS DISTINCT FROM
  CASE WHEN opint >= 537000000.0 / 163000000.0 OR isnan(opint) THEN 'compute-bound' ELSE 'memory-bound' END) FROM job_release
UNION ALL SELECT 'exit_state', count(*) FILTER (WHERE exit_state IS DISTINCT FROM
  CASE WHEN ec = 0 THEN 'completed' ELSE 'failed' END) FROM job_release
UNION ALL SELECT 'split_value', count(*) FILTER (WHERE split IS NULL OR split NOT IN ('train', 'test')) FROM job_release
UNION ALL SELECT 'split_order', count(*) FILTER (WHERE split = 'test' AND adt <= (SELECT m FROM mt)) FROM job_release
UNION ALL SELECT 'same_text', CAST(coalesce(sum(n) FILTER (WHERE v > 1), 0) AS BIGINT) FROM t
