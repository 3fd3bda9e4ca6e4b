-- Label numbers of job name, user and environment.
SELECT jid, [
  CASE WHEN regexp_full_match(split_part(jnam, '_', -1), '[0-9]+') THEN TRY_CAST(split_part(jnam, '_', -1) AS BIGINT) END,
  CASE WHEN regexp_full_match(split_part(usr, '_', -1), '[0-9]+') THEN TRY_CAST(split_part(usr, '_', -1) AS BIGINT) END,
  CASE WHEN regexp_full_match(split_part(jobenv_req, '_', -1), '[0-9]+') THEN TRY_CAST(split_part(jobenv_req, '_', -1) AS BIGINT) END
] AS features
FROM job_release
