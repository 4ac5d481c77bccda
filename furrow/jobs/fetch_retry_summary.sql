-- Fetch attempts per slice.
WITH r AS (SELECT DISTINCT response_id, commodity_desc, year, state_alpha, status, fetched_at FROM feed_responses)
SELECT commodity_desc, year, state_alpha, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 429) AS n_throttled,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_errors,
       count(*) FILTER (WHERE status IS NULL) AS n_timeouts,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max(struct_pack(v := status), (fetched_at, response_id)).v AS final_status,
       coalesce(bool_or(status = 200), false) AS succeeded
FROM r GROUP BY ALL
