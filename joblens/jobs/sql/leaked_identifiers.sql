WITH originals AS (
  SELECT DISTINCT feature, value FROM (
    SELECT 'usr' AS feature, usr AS value FROM job_dump UNION ALL SELECT 'jnam', jnam FROM job_dump
    UNION ALL SELECT 'jid', jid FROM job_dump UNION ALL SELECT 'jobenv_req', cr_jobenv_req FROM job_dump)
  WHERE value <> ''
), texts AS (
  SELECT 'job_release' AS table_name, unnest(map_entries(MAP {'jid': jid, 'usr': usr, 'jnam': jnam, 'adt': adt, 'qdt': qdt,
    'schedsdt': schedsdt, 'deldt': deldt, 'sdt': sdt, 'edt': edt, 'jobenv_req': jobenv_req, 'pclass': pclass,
    'exit_state': exit_state, 'split': split})) AS cell FROM job_release
  UNION ALL
  SELECT 'prior_map', unnest(map_entries(MAP {'feature': feature, 'value': value, 'label': label})) FROM prior_map
), features AS (SELECT unnest(['jid', 'usr', 'jnam', 'jobenv_req']) AS feature)
SELECT table_name, cell.key AS column_name, f.feature,
       count(DISTINCT o.value) AS n_values, count(o.value) AS n_rows
FROM texts CROSS JOIN features f LEFT JOIN originals o ON o.feature = f.feature AND o.value = cell.value
GROUP BY ALL
