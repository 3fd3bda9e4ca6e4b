-- Typed job rows of the dump; rows with unusable times or measures dropped.
SELECT jid AS jid,
  usr AS usr,
  jnam AS jnam,
  CASE WHEN regexp_full_match(cnumr, '[+-]?[0-9]+') THEN TRY_CAST(cnumr AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumr AS DOUBLE)) AS BIGINT) END AS cnumr,
  CASE WHEN regexp_full_match(cnumat, '[+-]?[0-9]+') THEN TRY_CAST(cnumat AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumat, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumat, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumat AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumat AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumat AS DOUBLE)) AS BIGINT) END AS cnumat,
  CASE WHEN regexp_full_match(cnumut, '[+-]?[0-9]+') THEN TRY_CAST(cnumut AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumut, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumut, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumut AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumut AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumut AS DOUBLE)) AS BIGINT) END AS cnumut,
  CASE WHEN regexp_full_match(nnumr, '[+-]?[0-9]+') THEN TRY_CAST(nnumr AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumr AS DOUBLE)) AS BIGINT) END AS nnumr,
  adt AS adt,
  qdt AS qdt,
  schedsdt AS schedsdt,
  deldt AS deldt,
  CASE WHEN regexp_full_match(ec, '[+-]?[0-9]+') THEN TRY_CAST(ec AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(ec, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(ec, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(ec AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(ec AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(ec AS DOUBLE)) AS BIGINT) END AS ec,
  CASE WHEN regexp_full_match(elpl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(elpl AS DOUBLE) WHEN regexp_full_match(elpl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(elpl, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN elpl LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS elpl,
  sdt AS sdt,
  edt AS edt,
  CASE WHEN regexp_full_match(nnuma, '[+-]?[0-9]+') THEN TRY_CAST(nnuma AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnuma, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnuma, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnuma AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnuma AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnuma AS DOUBLE)) AS BIGINT) END AS nnuma,
  CASE WHEN regexp_full_match(idle_time_ave, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(idle_time_ave AS DOUBLE) WHEN regexp_full_match(idle_time_ave, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(idle_time_ave, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN idle_time_ave LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS idle_time_ave,
  CASE WHEN regexp_full_match(nnumu, '[+-]?[0-9]+') THEN TRY_CAST(nnumu AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumu, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumu, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumu AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumu AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumu AS DOUBLE)) AS BIGINT) END AS nnumu,
  CASE WHEN regexp_full_match(perf1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf1 AS DOUBLE) WHEN regexp_full_match(perf1, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf1, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf1 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf1,
  CASE WHEN regexp_full_match(perf2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf2 AS DOUBLE) WHEN regexp_full_match(perf2, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf2, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf2 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf2,
  CASE WHEN regexp_full_match(perf3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf3 AS DOUBLE) WHEN regexp_full_match(perf3, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf3, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf3 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf3,
  CASE WHEN regexp_full_match(perf4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf4 AS DOUBLE) WHEN regexp_full_match(perf4, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf4, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf4 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf4,
  CASE WHEN regexp_full_match(perf5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf5 AS DOUBLE) WHEN regexp_full_match(perf5, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf5, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf5 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf5,
  CASE WHEN regexp_full_match(perf6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf6 AS DOUBLE) WHEN regexp_full_match(perf6, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf6, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf6 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf6,
  CASE WHEN regexp_full_match(mszl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mszl AS DOUBLE) WHEN regexp_full_match(mszl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(mszl, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN mszl LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS mszl,
  CASE WHEN regexp_full_match(pri, '[+-]?[0-9]+') THEN TRY_CAST(pri AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(pri, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(pri, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(pri AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(pri AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(pri AS DOUBLE)) AS BIGINT) END AS pri,
  CASE WHEN regexp_full_match(econ, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(econ AS DOUBLE) WHEN regexp_full_match(econ, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(econ, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN econ LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS econ,
  CASE WHEN regexp_full_match(avgpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(avgpcon AS DOUBLE) WHEN regexp_full_match(avgpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(avgpcon, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN avgpcon LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS avgpcon,
  CASE WHEN regexp_full_match(minpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(minpcon AS DOUBLE) WHEN regexp_full_match(minpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(minpcon, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN minpcon LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS minpcon,
  CASE WHEN regexp_full_match(maxpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(maxpcon AS DOUBLE) WHEN regexp_full_match(maxpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(maxpcon, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN maxpcon LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS maxpcon,
  CASE WHEN regexp_full_match(msza, '[+-]?[0-9]+') THEN TRY_CAST(msza AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(msza, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(msza, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(msza AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(msza AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(msza AS DOUBLE)) AS BIGINT) END AS msza,
  CASE WHEN regexp_full_match(mmszu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mmszu AS DOUBLE) WHEN regexp_full_match(mmszu, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(mmszu, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN mmszu LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS mmszu,
  CASE WHEN regexp_full_match(uctmut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(uctmut AS DOUBLE) WHEN regexp_full_match(uctmut, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(uctmut, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN uctmut LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS uctmut,
  CASE WHEN regexp_full_match(sctmut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(sctmut AS DOUBLE) WHEN regexp_full_match(sctmut, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(sctmut, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN sctmut LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS sctmut,
  CASE WHEN regexp_full_match(usctmut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(usctmut AS DOUBLE) WHEN regexp_full_match(usctmut, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(usctmut, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN usctmut LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS usctmut,
  cr_jobenv_req AS jobenv_req,
  CASE WHEN regexp_full_match(cr_freq_req, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_req AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_req, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_req, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_req AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_req AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_req AS DOUBLE)) AS BIGINT) END AS freq_req,
  CASE WHEN regexp_full_match(cr_freq_alloc, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_alloc AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_alloc, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_alloc, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_alloc AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_alloc AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_alloc AS DOUBLE)) AS BIGINT) END AS freq_alloc,
  CASE WHEN regexp_full_match(elp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(elp AS DOUBLE) WHEN regexp_full_match(elp, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(elp, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN elp LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS elp
FROM job_dump WHERE (coalesce(adt IS NOT NULL AND adt <> '' AND NOT starts_with(adt, '1970'), false) AND coalesce(sdt IS NOT NULL AND sdt <> '' AND NOT starts_with(sdt, '1970'), false) AND coalesce(edt IS NOT NULL AND edt <> '' AND NOT starts_with(edt, '1970'), false)) AND (coalesce(regexp_full_match(perf1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf1, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf2, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf3, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf4, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf5, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf6, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(elpl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(elpl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(elp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(elp, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(idle_time_ave, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(idle_time_ave, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(econ, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(econ, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(avgpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(avgpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(minpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(minpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(maxpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(maxpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(mmszu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(mmszu, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(mszl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(mszl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false)) AND ((CASE WHEN regexp_full_match(cnumr, '[+-]?[0-9]+') THEN TRY_CAST(cnumr AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumr AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cnumat, '[+-]?[0-9]+') THEN TRY_CAST(cnumat AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumat, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumat, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumat AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumat AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumat AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cnumut, '[+-]?[0-9]+') THEN TRY_CAST(cnumut AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cnumut, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cnumut, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cnumut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cnumut AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cnumut AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cnumut AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(nnumr, '[+-]?[0-9]+') THEN TRY_CAST(nnumr AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumr, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumr, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumr AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumr AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumr AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(nnuma, '[+-]?[0-9]+') THEN TRY_CAST(nnuma AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnuma, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnuma, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnuma, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnuma AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnuma AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnuma AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(nnumu, '[+-]?[0-9]+') THEN TRY_CAST(nnumu AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(nnumu, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(nnumu, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(nnumu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(nnumu AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(nnumu AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(nnumu AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cr_freq_req, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_req AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_req, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_req, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_req, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_req AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_req AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_req AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(cr_freq_alloc, '[+-]?[0-9]+') THEN TRY_CAST(cr_freq_alloc AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(cr_freq_alloc, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(cr_freq_alloc, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(cr_freq_alloc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(cr_freq_alloc AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(cr_freq_alloc AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(cr_freq_alloc AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(ec, '[+-]?[0-9]+') THEN TRY_CAST(ec AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(ec, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(ec, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(ec, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(ec AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(ec AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(ec AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(pri, '[+-]?[0-9]+') THEN TRY_CAST(pri AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(pri, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(pri, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(pri, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(pri AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(pri AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(pri AS DOUBLE)) AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_full_match(msza, '[+-]?[0-9]+') THEN TRY_CAST(msza AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_extract(msza, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(msza, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) WHEN regexp_full_match(msza, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(msza AS DOUBLE) >= -9223372036854775808.0 AND TRY_CAST(msza AS DOUBLE) < 9223372036854775808.0 THEN CAST(trunc(TRY_CAST(msza AS DOUBLE)) AS BIGINT) END) IS NOT NULL)
