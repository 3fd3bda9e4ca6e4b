-- Published jobs whose per-node powers all lie strictly inside (10, 300) W.
SELECT jid, adt, nnuma, minpcon / nnuma AS nminpcon, avgpcon / nnuma AS navgpcon, maxpcon / nnuma AS nmaxpcon
FROM job_release
WHERE nnuma <> 0 AND minpcon / nnuma > 10 AND minpcon / nnuma < 300 AND avgpcon / nnuma > 10 AND avgpcon / nnuma < 300 AND maxpcon / nnuma > 10 AND maxpcon / nnuma < 300 AND NOT isnan(minpcon / nnuma) AND NOT isnan(avgpcon / nnuma) AND NOT isnan(maxpcon / nnuma)
