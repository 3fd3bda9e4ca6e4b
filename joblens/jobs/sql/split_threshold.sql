-- n rows, k = min(ceil(n * 0.8), n), and the k-th smallest arrival time.
WITH c AS (SELECT count(*) AS n FROM job_release),
p AS (SELECT n, CAST(least(ceil(n * 0.8::DOUBLE), n) AS BIGINT) AS k FROM c),
r AS (SELECT adt, row_number() OVER (ORDER BY adt) AS rn FROM job_release)
SELECT p.n, p.k, (SELECT adt FROM r WHERE rn = p.k) AS threshold FROM p
