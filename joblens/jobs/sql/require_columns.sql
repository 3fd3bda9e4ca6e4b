-- Required columns each dump file's header lacks, in required order.
WITH h AS (SELECT file_name, string_split(line, ',') AS names FROM dump_csv_lines WHERE line_no = 0),
r AS (
  SELECT file_name, list_transform(names, lambda x:
           CASE WHEN x = 'cr_jobenv_req' AND NOT list_contains(names, 'jobenv_req') THEN 'jobenv_req'
                WHEN x = 'cr_freq_req' AND NOT list_contains(names, 'freq_req') THEN 'freq_req'
                WHEN x = 'cr_freq_alloc' AND NOT list_contains(names, 'freq_alloc') THEN 'freq_alloc'
                ELSE x END) AS names
  FROM h
),
m AS (
  SELECT file_name, list_filter(['jid', 'usr', 'jnam', 'cnumr', 'cnumat', 'cnumut', 'nnumr', 'adt', 'qdt',
      'schedsdt', 'deldt', 'ec', 'elpl', 'sdt', 'edt', 'nnuma', 'idle_time_ave', 'nnumu', 'perf1', 'perf2',
      'perf3', 'perf4', 'perf5', 'perf6', 'mszl', 'pri', 'econ', 'avgpcon', 'minpcon', 'maxpcon', 'msza',
      'mmszu', 'uctmut', 'sctmut', 'usctmut', 'jobenv_req', 'freq_req', 'freq_alloc', 'elp'],
      lambda x: NOT list_contains(names, x)) AS missing
  FROM r
)
SELECT file_name, missing, len(missing) = 0 AS ok FROM m
