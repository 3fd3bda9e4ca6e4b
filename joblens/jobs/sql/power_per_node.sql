-- Per-node powers in IEEE doubles (nnuma = 0 gives inf or NaN).
SELECT jid, nnuma,
       CAST(minpcon AS DOUBLE) / nnuma AS nminpcon,
       CAST(avgpcon AS DOUBLE) / nnuma AS navgpcon,
       CAST(maxpcon AS DOUBLE) / nnuma AS nmaxpcon
FROM job_release
