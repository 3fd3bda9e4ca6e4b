-- The fifteen measured quantities as doubles; rows with any failure dropped.
SELECT jid, CASE WHEN regexp_full_match(perf1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf1 AS DOUBLE) WHEN regexp_full_match(perf1, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf1, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf1 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf1, CASE WHEN regexp_full_match(perf2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf2 AS DOUBLE) WHEN regexp_full_match(perf2, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf2, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf2 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf2, CASE WHEN regexp_full_match(perf3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf3 AS DOUBLE) WHEN regexp_full_match(perf3, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf3, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf3 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf3, CASE WHEN regexp_full_match(perf4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf4 AS DOUBLE) WHEN regexp_full_match(perf4, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf4, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf4 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf4, CASE WHEN regexp_full_match(perf5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf5 AS DOUBLE) WHEN regexp_full_match(perf5, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf5, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf5 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf5, CASE WHEN regexp_full_match(perf6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf6 AS DOUBLE) WHEN regexp_full_match(perf6, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf6, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf6 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf6, CASE WHEN regexp_full_match(elpl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(elpl AS DOUBLE) WHEN regexp_full_match(elpl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(elpl, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN elpl LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS elpl, CASE WHEN regexp_full_match(elp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(elp AS DOUBLE) WHEN regexp_full_match(elp, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(elp, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN elp LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS elp, CASE WHEN regexp_full_match(idle_time_ave, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(idle_time_ave AS DOUBLE) WHEN regexp_full_match(idle_time_ave, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(idle_time_ave, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN idle_time_ave LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS idle_time_ave, CASE WHEN regexp_full_match(econ, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(econ AS DOUBLE) WHEN regexp_full_match(econ, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(econ, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN econ LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS econ, CASE WHEN regexp_full_match(avgpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(avgpcon AS DOUBLE) WHEN regexp_full_match(avgpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(avgpcon, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN avgpcon LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS avgpcon, CASE WHEN regexp_full_match(minpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(minpcon AS DOUBLE) WHEN regexp_full_match(minpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(minpcon, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN minpcon LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS minpcon, CASE WHEN regexp_full_match(maxpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(maxpcon AS DOUBLE) WHEN regexp_full_match(maxpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(maxpcon, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN maxpcon LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS maxpcon, CASE WHEN regexp_full_match(mmszu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mmszu AS DOUBLE) WHEN regexp_full_match(mmszu, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(mmszu, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN mmszu LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS mmszu, CASE WHEN regexp_full_match(mszl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(mszl AS DOUBLE) WHEN regexp_full_match(mszl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(mszl, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN mszl LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS mszl
FROM job_dump WHERE coalesce(regexp_full_match(perf1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf1, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf2, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf3, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf4, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf5, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf6, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf6, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(elpl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(elpl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(elp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(elp, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(idle_time_ave, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(idle_time_ave, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(econ, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(econ, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(avgpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(avgpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(minpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(minpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(maxpcon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(maxpcon, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(mmszu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(mmszu, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(mszl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(mszl, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false)
