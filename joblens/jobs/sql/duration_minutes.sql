-- Durations in whole minutes, truncated toward zero.
SELECT jid, duration, CAST(trunc(duration / 60) AS BIGINT) AS dur_min FROM job_release
