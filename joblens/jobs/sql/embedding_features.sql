-- Each job's embedding with its month-holdout split.
SELECT jid,
       CASE WHEN regexp_replace(substr(adt, 3, 5), '-', '_') IN ('23_06', '23_07', '23_08', '23_09', '23_10', '23_11',
            '23_12', '24_01', '24_02', '24_03', '24_04') THEN 'test' ELSE 'train' END AS split,
       embedding AS features
FROM job_release
