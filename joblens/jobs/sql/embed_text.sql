-- Text embedded for each dump row: original user, job name and environment.
SELECT jid, concat_ws(',', nullif(usr, ''), nullif(jnam, ''), nullif(cr_jobenv_req, '')) AS embed_text FROM job_dump
