-- CPU times as doubles, null where they do not parse.
SELECT jid, CASE WHEN regexp_full_match(uctmut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(uctmut AS DOUBLE) WHEN regexp_full_match(uctmut, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(uctmut, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN uctmut LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS uctmut, CASE WHEN regexp_full_match(sctmut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(sctmut AS DOUBLE) WHEN regexp_full_match(sctmut, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(sctmut, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN sctmut LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS sctmut, CASE WHEN regexp_full_match(usctmut, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(usctmut AS DOUBLE) WHEN regexp_full_match(usctmut, '[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])') THEN CASE WHEN lower(ltrim(usctmut, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN usctmut LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS usctmut
FROM job_dump
