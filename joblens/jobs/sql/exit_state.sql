-- Exit code and completed/failed label of dump rows whose code parses.
SELECT jid, ec, CASE WHEN ec = 0 THEN 'completed' ELSE 'failed' END AS exit_state FROM (SELECT jid, CASE WHEN regexp_full_match(ec, '[+-]?[0-9]+') THEN TRY_CAST(ec AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(ec, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(ec, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(ec AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(ec AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(ec AS DOUBLE)) AS BIGINT) END AS ec FROM job_dump) WHERE ec IS NOT NULL
