-- Comma-joined pseudonym labels of each published job, empty parts skipped.
SELECT jid, concat_ws(',', nullif(usr, ''), nullif(jnam, ''), nullif(jobenv_req, '')) AS embed_text
FROM job_release
