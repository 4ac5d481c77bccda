-- Runs of failed attempts with no answered one between them and at most 30 minutes from each to the next.
WITH attempt AS (SELECT DISTINCT ON (response_id) response_id, fetched_at, commodity_desc, year, state_alpha,
    status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS failed FROM feed_responses),
placed AS (SELECT *, count(*) FILTER (NOT failed) OVER w AS answered,
    min(fetched_at) FILTER (NOT failed) OVER (ORDER BY fetched_at, response_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
  FROM attempt WINDOW w AS (ORDER BY fetched_at, response_id)),
step AS (SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w > INTERVAL 30 MINUTE, false) AS opens FROM placed WHERE failed WINDOW w AS (PARTITION BY answered ORDER BY fetched_at, response_id)),
run AS (SELECT *, sum(opens::INT) OVER (PARTITION BY answered ORDER BY fetched_at, response_id) AS no FROM step)
SELECT arg_min(response_id, (fetched_at, response_id)) AS first_response_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
  count(*) AS n_attempts, count(DISTINCT (commodity_desc, year, state_alpha)) AS n_slices, min(recovered_at) AS recovered_at
FROM run GROUP BY answered, no
