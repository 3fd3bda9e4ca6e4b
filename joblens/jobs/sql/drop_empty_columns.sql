-- Dump columns left after dropping junk and all-null columns, with positions.
SELECT column_name, position FROM (
SELECT 'source_file' AS column_name, CAST(1 AS BIGINT) AS position, count(source_file) AS n FROM job_dump
UNION ALL SELECT 'jid' AS column_name, CAST(2 AS BIGINT) AS position, count(jid) AS n FROM job_dump
UNION ALL SELECT 'usr' AS column_name, CAST(3 AS BIGINT) AS position, count(usr) AS n FROM job_dump
UNION ALL SELECT 'jnam' AS column_name, CAST(4 AS BIGINT) AS position, count(jnam) AS n FROM job_dump
UNION ALL SELECT 'cnumr' AS column_name, CAST(5 AS BIGINT) AS position, count(cnumr) AS n FROM job_dump
UNION ALL SELECT 'cnumat' AS column_name, CAST(6 AS BIGINT) AS position, count(cnumat) AS n FROM job_dump
UNION ALL SELECT 'cnumut' AS column_name, CAST(7 AS BIGINT) AS position, count(cnumut) AS n FROM job_dump
UNION ALL SELECT 'nnumr' AS column_name, CAST(8 AS BIGINT) AS position, count(nnumr) AS n FROM job_dump
UNION ALL SELECT 'adt' AS column_name, CAST(9 AS BIGINT) AS position, count(adt) AS n FROM job_dump
UNION ALL SELECT 'qdt' AS column_name, CAST(10 AS BIGINT) AS position, count(qdt) AS n FROM job_dump
UNION ALL SELECT 'schedsdt' AS column_name, CAST(11 AS BIGINT) AS position, count(schedsdt) AS n FROM job_dump
UNION ALL SELECT 'deldt' AS column_name, CAST(12 AS BIGINT) AS position, count(deldt) AS n FROM job_dump
UNION ALL SELECT 'ec' AS column_name, CAST(13 AS BIGINT) AS position, count(ec) AS n FROM job_dump
UNION ALL SELECT 'elpl' AS column_name, CAST(14 AS BIGINT) AS position, count(elpl) AS n FROM job_dump
UNION ALL SELECT 'elp' AS column_name, CAST(15 AS BIGINT) AS position, count(elp) AS n FROM job_dump
UNION ALL SELECT 'sdt' AS column_name, CAST(16 AS BIGINT) AS position, count(sdt) AS n FROM job_dump
UNION ALL SELECT 'edt' AS column_name, CAST(17 AS BIGINT) AS position, count(edt) AS n FROM job_dump
UNION ALL SELECT 'nnuma' AS column_name, CAST(18 AS BIGINT) AS position, count(nnuma) AS n FROM job_dump
UNION ALL SELECT 'idle_time_ave' AS column_name, CAST(19 AS BIGINT) AS position, count(idle_time_ave) AS n FROM job_dump
UNION ALL SELECT 'nnumu' AS column_name, CAST(20 AS BIGINT) AS position, count(nnumu) AS n FROM job_dump
UNION ALL SELECT 'perf1' AS column_name, CAST(21 AS BIGINT) AS position, count(perf1) AS n FROM job_dump
UNION ALL SELECT 'perf2' AS column_name, CAST(22 AS BIGINT) AS position, count(perf2) AS n FROM job_dump
UNION ALL SELECT 'perf3' AS column_name, CAST(23 AS BIGINT) AS position, count(perf3) AS n FROM job_dump
UNION ALL SELECT 'perf4' AS column_name, CAST(24 AS BIGINT) AS position, count(perf4) AS n FROM job_dump
UNION ALL SELECT 'perf5' AS column_name, CAST(25 AS BIGINT) AS position, count(perf5) AS n FROM job_dump
UNION ALL SELECT 'perf6' AS column_name, CAST(26 AS BIGINT) AS position, count(perf6) AS n FROM job_dump
UNION ALL SELECT 'mszl' AS column_name, CAST(27 AS BIGINT) AS position, count(mszl) AS n FROM job_dump
UNION ALL SELECT 'pri' AS column_name, CAST(28 AS BIGINT) AS position, count(pri) AS n FROM job_dump
UNION ALL SELECT 'econ' AS column_name, CAST(29 AS BIGINT) AS position, count(econ) AS n FROM job_dump
UNION ALL SELECT 'avgpcon' AS column_name, CAST(30 AS BIGINT) AS position, count(avgpcon) AS n FROM job_dump
UNION ALL SELECT 'minpcon' AS column_name, CAST(31 AS BIGINT) AS position, count(minpcon) AS n FROM job_dump
UNION ALL SELECT 'maxpcon' AS column_name, CAST(32 AS BIGINT) AS position, count(maxpcon) AS n FROM job_dump
UNION ALL SELECT 'msza' AS column_name, CAST(33 AS BIGINT) AS position, count(msza) AS n FROM job_dump
UNION ALL SELECT 'mmszu' AS column_name, CAST(34 AS BIGINT) AS position, count(mmszu) AS n FROM job_dump
UNION ALL SELECT 'uctmut' AS column_name, CAST(35 AS BIGINT) AS position, count(uctmut) AS n FROM job_dump
UNION ALL SELECT 'sctmut' AS column_name, CAST(36 AS BIGINT) AS position, count(sctmut) AS n FROM job_dump
UNION ALL SELECT 'usctmut' AS column_name, CAST(37 AS BIGINT) AS position, count(usctmut) AS n FROM job_dump
UNION ALL SELECT 'cr_jobenv_req' AS column_name, CAST(38 AS BIGINT) AS position, count(cr_jobenv_req) AS n FROM job_dump
UNION ALL SELECT 'cr_freq_req' AS column_name, CAST(39 AS BIGINT) AS position, count(cr_freq_req) AS n FROM job_dump
UNION ALL SELECT 'cr_freq_alloc' AS column_name, CAST(40 AS BIGINT) AS position, count(cr_freq_alloc) AS n FROM job_dump
) WHERE n > 0
