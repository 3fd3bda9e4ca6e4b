-- Rows and exact distinct identifiers and texts per month, plus an overall row (ym null).
WITH t AS (
  SELECT regexp_replace(substr(adt, 3, 5), '-', '_') AS ym, jid, usr, jnam, jobenv_req,
         concat_ws(',', nullif(usr, ''), nullif(jnam, ''), nullif(jobenv_req, '')) AS txt
  FROM job_release
)
SELECT ym, count(*) AS n_jobs, count(DISTINCT jid) AS n_jid, count(DISTINCT usr) AS n_usr,
       count(DISTINCT jnam) AS n_jnam, count(DISTINCT jobenv_req) AS n_jobenv_req,
       count(DISTINCT txt) AS n_texts
FROM t GROUP BY ym
UNION ALL
SELECT NULL, count(*), count(DISTINCT jid), count(DISTINCT usr), count(DISTINCT jnam),
       count(DISTINCT jobenv_req), count(DISTINCT txt)
FROM t
