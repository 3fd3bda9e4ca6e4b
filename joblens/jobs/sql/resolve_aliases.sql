-- Header names by position with cr_ names resolved when the plain name is absent.
WITH h AS (SELECT file_name, string_split(line, ',') AS names FROM dump_csv_lines WHERE line_no = 0),
p AS (SELECT file_name, names, unnest(names) AS name, generate_subscripts(names, 1) AS position FROM h)
SELECT file_name, CAST(position AS BIGINT) AS position,
       CASE WHEN name = 'cr_jobenv_req' AND NOT list_contains(names, 'jobenv_req') THEN 'jobenv_req'
            WHEN name = 'cr_freq_req' AND NOT list_contains(names, 'freq_req') THEN 'freq_req'
            WHEN name = 'cr_freq_alloc' AND NOT list_contains(names, 'freq_alloc') THEN 'freq_alloc'
            ELSE name END AS name
FROM p
