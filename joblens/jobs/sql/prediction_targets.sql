-- The four baseline targets of each published job.
SELECT jid, exit_state, pclass,
       CASE WHEN nnuma <> 0 AND isfinite(avgpcon / nnuma) AND avgpcon / nnuma >= -9223372036854775808.0
                 AND avgpcon / nnuma < 9223372036854775808.0
            THEN CAST(trunc(avgpcon / nnuma) AS BIGINT) END AS power_target,
       CASE WHEN isfinite(duration) THEN CAST(trunc(duration / 60) AS BIGINT) END AS duration_target
FROM job_release
