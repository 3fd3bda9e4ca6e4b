WITH facts AS (
  SELECT jid, usr, adt[1:10] AS day, nnumr, elpl, exit_state,
    CASE WHEN isfinite(duration) THEN trunc(duration / 60) ELSE duration END AS minutes FROM job_release
), sets AS (
  SELECT day, nnumr, elpl, minutes, exit_state, min(jid) AS jid, list(DISTINCT usr) FILTER (WHERE usr IS NOT NULL) AS users,
    concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(nnumr) = 0 THEN 'nnumr' END,
      CASE WHEN grouping(elpl) = 0 THEN 'elpl' END, CASE WHEN grouping(minutes) = 0 THEN 'minutes' END,
      CASE WHEN grouping(exit_state) = 0 THEN 'exit_state' END) AS facts
  FROM facts GROUP BY CUBE (day, nnumr, elpl, minutes, exit_state) HAVING count(DISTINCT jid) = 1
), known AS (SELECT DISTINCT facts, unnest(users) AS usr FROM sets),
exposed AS (SELECT facts, count(DISTINCT jid) AS n FROM known JOIN job_release USING (usr) GROUP BY facts),
names AS (
  SELECT concat_ws(',', CASE WHEN i & 1 > 0 THEN 'day' END, CASE WHEN i & 2 > 0 THEN 'nnumr' END, CASE WHEN i & 4 > 0 THEN 'elpl' END,
    CASE WHEN i & 8 > 0 THEN 'minutes' END, CASE WHEN i & 16 > 0 THEN 'exit_state' END) AS facts
  FROM range(1, 32) t(i)
)
SELECT facts, (SELECT count(DISTINCT jid) FROM sets WHERE sets.facts = names.facts) AS n_singled,
  (SELECT count(*) FROM known WHERE known.facts = names.facts) AS n_users,
  coalesce((SELECT n FROM exposed WHERE exposed.facts = names.facts), 0) AS n_exposed
FROM names
