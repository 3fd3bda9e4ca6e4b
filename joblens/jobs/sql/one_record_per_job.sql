WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY jid) AS n_records,
    row_number() OVER (PARTITION BY jid ORDER BY source_file DESC NULLS LAST, edt DESC NULLS LAST,
      usr DESC NULLS LAST, jnam DESC NULLS LAST, cnumr DESC NULLS LAST, cnumat DESC NULLS LAST,
      cnumut DESC NULLS LAST, nnumr DESC NULLS LAST, adt DESC NULLS LAST, qdt DESC NULLS LAST,
      schedsdt DESC NULLS LAST, deldt DESC NULLS LAST, ec DESC NULLS LAST, elpl DESC NULLS LAST, elp DESC NULLS LAST,
      sdt DESC NULLS LAST, nnuma DESC NULLS LAST, idle_time_ave DESC NULLS LAST, nnumu DESC NULLS LAST,
      perf1 DESC NULLS LAST, perf2 DESC NULLS LAST, perf3 DESC NULLS LAST, perf4 DESC NULLS LAST,
      perf5 DESC NULLS LAST, perf6 DESC NULLS LAST, mszl DESC NULLS LAST, pri DESC NULLS LAST, econ DESC NULLS LAST,
      avgpcon DESC NULLS LAST, minpcon DESC NULLS LAST, maxpcon DESC NULLS LAST, msza DESC NULLS LAST,
      mmszu DESC NULLS LAST, uctmut DESC NULLS LAST, sctmut DESC NULLS LAST, usctmut DESC NULLS LAST,
      cr_jobenv_req DESC NULLS LAST, cr_freq_req DESC NULLS LAST, cr_freq_alloc DESC NULLS LAST,
      ermsg DESC NULLS LAST, fjprofiler DESC NULLS LAST) AS place
  FROM job_dump
), versions AS (
  SELECT jid, count(*) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM job_dump) GROUP BY jid
)
SELECT ranked.* EXCLUDE (place), n_versions FROM ranked JOIN versions USING (jid) WHERE place = 1
