-- Test for arrivals in the holdout months 23_06 to 24_04, else train.
SELECT jid, ym, CASE WHEN ym IN ('23_06', '23_07', '23_08', '23_09', '23_10', '23_11', '23_12',
                                 '24_01', '24_02', '24_03', '24_04') THEN 'test' ELSE 'train' END AS split
FROM (SELECT jid, CASE WHEN strpos(substr(adt, 3, 5), '-') > 0
                       THEN substr(substr(adt, 3, 5), 1, strpos(substr(adt, 3, 5), '-') - 1) || '_' || substr(substr(adt, 3, 5), strpos(substr(adt, 3, 5), '-') + 1)
                       ELSE substr(adt, 3, 5) END AS ym FROM job_release)
