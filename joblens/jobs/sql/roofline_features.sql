-- Roofline features of dump rows with usable counters, IEEE division.
WITH t AS (SELECT jid, CASE WHEN regexp_full_match(perf2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf2 AS DOUBLE) WHEN regexp_full_match(perf2, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf2, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf2 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf2, CASE WHEN regexp_full_match(perf3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf3 AS DOUBLE) WHEN regexp_full_match(perf3, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf3, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf3 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf3, CASE WHEN regexp_full_match(perf4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf4 AS DOUBLE) WHEN regexp_full_match(perf4, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf4, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf4 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf4, CASE WHEN regexp_full_match(perf5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(perf5 AS DOUBLE) WHEN regexp_full_match(perf5, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(perf5, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN perf5 LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS perf5, CASE WHEN regexp_full_match(elp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(elp AS DOUBLE) WHEN regexp_full_match(elp, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(elp, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN elp LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS elp, CASE WHEN regexp_full_match(idle_time_ave, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(idle_time_ave AS DOUBLE) WHEN regexp_full_match(idle_time_ave, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(idle_time_ave, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN idle_time_ave LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS idle_time_ave FROM job_dump WHERE coalesce(regexp_full_match(perf2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf2, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf3, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf4, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf4, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(perf5, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(perf5, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(elp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(elp, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false) AND coalesce(regexp_full_match(idle_time_ave, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(idle_time_ave, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])'), false)),
f AS (SELECT jid, (perf2 + perf3 * 4) / (elp - idle_time_ave) AS flops, (((perf4 + perf5) / 12) * 256) / (elp - idle_time_ave) AS mbwidth FROM t)
SELECT jid, flops, mbwidth, flops / mbwidth AS opint, CASE WHEN flops / mbwidth >= 537000000.0 / 163000000.0 OR isnan(flops / mbwidth) THEN 'compute-bound' ELSE 'memory-bound' END AS pclass FROM f
