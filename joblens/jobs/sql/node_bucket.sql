-- Node-count range label of each published job.
SELECT jid, nnuma,
  CASE WHEN nnuma >= 0 AND nnuma < 10 THEN '[1, 10)'
       WHEN nnuma >= 10 AND nnuma < 100 THEN '[10, 100)'
       WHEN nnuma >= 100 AND nnuma < 1000 THEN '[100, 1K)'
       WHEN nnuma >= 1000 AND nnuma < 10000 THEN '[1k, 10K)'
       WHEN nnuma >= 10000 AND nnuma < 100000 THEN '[10K, 100K)'
       WHEN nnuma >= 100000 AND nnuma < 200000 THEN '[100K, 1M)' END AS node_bucket
FROM job_release
