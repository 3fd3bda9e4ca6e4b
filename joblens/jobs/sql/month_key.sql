-- YY_MM month key from characters 3-7 of the arrival time, first '-' made '_'.
SELECT jid, adt, CASE WHEN strpos(substr(adt, 3, 5), '-') > 0 THEN substr(substr(adt, 3, 5), 1, strpos(substr(adt, 3, 5), '-') - 1) || '_' || substr(substr(adt, 3, 5), strpos(substr(adt, 3, 5), '-') + 1) ELSE substr(adt, 3, 5) END AS ym FROM job_dump
