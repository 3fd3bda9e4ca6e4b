-- Train when the arrival time is at most the 0.8-quantile arrival time, else test.
WITH c AS (SELECT count(*) AS n FROM job_release),
p AS (SELECT CAST(least(ceil(n * 0.8::DOUBLE), n) AS BIGINT) AS k FROM c),
t AS (SELECT adt AS threshold FROM (SELECT adt, row_number() OVER (ORDER BY adt) AS rn FROM job_release), p WHERE rn = p.k)
SELECT jid, adt, CASE WHEN adt <= (SELECT threshold FROM t) THEN 'train' ELSE 'test' END AS split FROM job_release
