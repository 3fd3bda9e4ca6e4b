WITH jobs AS (
  SELECT try_cast(sdt AS TIMESTAMP) AS s, try_cast(edt AS TIMESTAMP) AS e, nnuma AS w, exit_state
  FROM job_release WHERE regexp_full_match(sdt, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND regexp_full_match(edt, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
), parts AS (
  SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS d
  FROM jobs WHERE s < e AND w > 0
), sums AS (
  SELECT d, count(*) AS n_jobs,
    sum(w * date_diff('second', greatest(s, d), least(e, d + INTERVAL 1 DAY))) AS node_seconds,
    coalesce(sum(w * date_diff('second', greatest(s, d), least(e, d + INTERVAL 1 DAY))) FILTER (WHERE exit_state = 'failed'), 0) AS failed
  FROM parts GROUP BY d
), instants AS (SELECT DISTINCT d, greatest(s, d) AS t FROM parts),
peaks AS (
  SELECT d, max(held) AS peak FROM (
    SELECT i.d, i.t, sum(p.w) AS held FROM instants i JOIN parts p ON p.d = i.d AND p.s <= i.t AND i.t < p.e GROUP BY i.d, i.t)
  GROUP BY d
)
SELECT strftime(d, '%Y-%m-%d') AS day, n_jobs, node_seconds::BIGINT AS node_seconds, failed::BIGINT AS failed_node_seconds,
       peak::BIGINT AS peak_nodes
FROM sums JOIN peaks USING (d)
