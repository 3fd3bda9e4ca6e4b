-- Power-band jobs per node-count range, every range present.
WITH b AS (
  SELECT nnuma FROM job_release WHERE nnuma <> 0 AND minpcon / nnuma > 10 AND minpcon / nnuma < 300 AND avgpcon / nnuma > 10 AND avgpcon / nnuma < 300 AND maxpcon / nnuma > 10 AND maxpcon / nnuma < 300 AND NOT isnan(minpcon / nnuma) AND NOT isnan(avgpcon / nnuma) AND NOT isnan(maxpcon / nnuma)
), labels(node_bucket, lo, hi) AS (
  VALUES ('[1, 10)', 0, 10), ('[10, 100)', 10, 100), ('[100, 1K)', 100, 1000),
         ('[1k, 10K)', 1000, 10000), ('[10K, 100K)', 10000, 100000), ('[100K, 1M)', 100000, 200000)
)
SELECT l.node_bucket, count(b.nnuma) AS n_jobs
FROM labels l LEFT JOIN b ON b.nnuma >= l.lo AND b.nnuma < l.hi
GROUP BY l.node_bucket
