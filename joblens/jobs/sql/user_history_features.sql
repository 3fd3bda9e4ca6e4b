WITH jobs AS (SELECT *, row_number() OVER () AS id FROM job_release)
SELECT a.jid, a.usr, a.adt,
  count(*) FILTER (WHERE b.edt < a.adt) AS n_ended,
  count(*) FILTER (WHERE b.edt < a.adt AND b.exit_state = 'failed') AS n_failed,
  avg(b.duration) FILTER (WHERE b.edt < a.adt) AS mean_duration,
  CASE arg_max(b.exit_state = 'failed', {'edt': b.edt, 'failed': b.exit_state = 'failed'}) FILTER (WHERE b.edt < a.adt)
    WHEN true THEN 'failed' WHEN false THEN 'completed' END AS last_exit_state,
  count(*) FILTER (WHERE b.adt < a.adt AND a.adt <= b.edt) AS n_open
FROM jobs a LEFT JOIN jobs b ON a.usr = b.usr
GROUP BY a.id, a.jid, a.usr, a.adt
