-- The eleven integer fields truncated toward zero; rows with any failure dropped.
SELECT jid, CASE WHEN regexp_full_match(cnumr, '[+-]?[0-9]+') THEN TRY_CAST(cnumr AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumr AS DOUBLE)) AS BIGINT) END AS cnumr, CASE WHEN regexp_full_match(cnumat, '[+-]?[0-9]+') THEN TRY_CAST(cnumat AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumat, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumat, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumat AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumat AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumat AS DOUBLE)) AS BIGINT) END AS cnumat, CASE WHEN regexp_full_match(cnumut, '[+-]?[0-9]+') THEN TRY_CAST(cnumut AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumut, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumut, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumut AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumut AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumut AS DOUBLE)) AS BIGINT) END AS cnumut, CASE WHEN regexp_full_match(nnumr, '[+-]?[0-9]+') THEN TRY_CAST(nnumr AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumr AS DOUBLE)) AS BIGINT) END AS nnumr, CASE WHEN regexp_full_match(nnuma, '[+-]?[0-9]+') THEN TRY_CAST(nnuma AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnuma, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnuma, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnuma AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnuma AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnuma AS DOUBLE)) AS BIGINT) END AS nnuma, CASE WHEN regexp_full_match(nnumu, '[+-]?[0-9]+') THEN TRY_CAST(nnumu AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumu, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumu, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumu AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumu AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumu AS DOUBLE)) AS BIGINT) END AS nnumu, CASE WHEN regexp_full_match(cr_freq_req, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_req AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_req, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_req, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_req AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_req AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_req AS DOUBLE)) AS BIGINT) END AS freq_req, CASE WHEN regexp_full_match(cr_freq_alloc, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_alloc AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_alloc, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_alloc, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_alloc AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_alloc AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_alloc AS DOUBLE)) AS BIGINT) END AS freq_alloc, CASE WHEN regexp_full_match(ec, '[+-]?[0-9]+') THEN TRY_CAST(ec AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(ec, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(ec, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(ec AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(ec AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(ec AS DOUBLE)) AS BIGINT) END AS ec, CASE WHEN regexp_full_match(pri, '[+-]?[0-9]+') THEN TRY_CAST(pri AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(pri, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(pri, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(pri AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(pri AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(pri AS DOUBLE)) AS BIGINT) END AS pri, CASE WHEN regexp_full_match(msza, '[+-]?[0-9]+') THEN TRY_CAST(msza AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(msza, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(msza, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(msza AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(msza AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(msza AS DOUBLE)) AS BIGINT) END AS msza
FROM job_dump WHERE (CASE WHEN regexp_full_match(cnumr, '[+-]?[0-9]+') THEN TRY_CAST(cnumr AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumr AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cnumat, '[+-]?[0-9]+') THEN TRY_CAST(cnumat AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumat, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumat, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumat AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumat AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumat AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cnumut, '[+-]?[0-9]+') THEN TRY_CAST(cnumut AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumut, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumut, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumut AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumut AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumut AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(nnumr, '[+-]?[0-9]+') THEN TRY_CAST(nnumr AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumr AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(nnuma, '[+-]?[0-9]+') THEN TRY_CAST(nnuma AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnuma, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnuma, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnuma AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnuma AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnuma AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(nnumu, '[+-]?[0-9]+') THEN TRY_CAST(nnumu AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumu, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumu, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumu AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumu AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumu AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cr_freq_req, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_req AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_req, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_req, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_req AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_req AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_req AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cr_freq_alloc, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_alloc AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_alloc, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_alloc, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_alloc AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_alloc AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_alloc AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(ec, '[+-]?[0-9]+') THEN TRY_CAST(ec AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(ec, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(ec, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(ec AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(ec AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(ec AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(pri, '[+-]?[0-9]+') THEN TRY_CAST(pri AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(pri, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(pri, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(pri AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(pri AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(pri AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(msza, '[+-]?[0-9]+') THEN TRY_CAST(msza AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(msza, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(msza, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(msza AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(msza AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(msza AS DOUBLE)) AS BIGINT) END) IS NOT NULL
