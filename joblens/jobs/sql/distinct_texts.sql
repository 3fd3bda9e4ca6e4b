-- Distinct embedding texts of the dump ('' included).
SELECT DISTINCT concat_ws(',', nullif(usr, ''), nullif(jnam, ''), nullif(cr_jobenv_req, '')) AS embed_text
FROM job_dump
