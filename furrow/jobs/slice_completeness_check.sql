-- Records received per slice against the last count before the download.
WITH usable AS (SELECT *, CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.count') AS BIGINT) AS n FROM count_responses
  WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.count') IN ('UBIGINT', 'BIGINT')),
received AS (SELECT *, json_array_length(CASE WHEN json_valid(body) THEN body END, '$.data') AS n_received FROM feed_responses
  WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY commodity_desc, year, state_alpha ORDER BY fetched_at DESC, response_id DESC) = 1),
counted AS (SELECT r.response_id, u.n FROM received r JOIN usable u USING (commodity_desc, year, state_alpha) WHERE u.counted_at <= r.fetched_at
  QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY u.counted_at DESC, u.count_id DESC) = 1)
SELECT commodity_desc, year, state_alpha, response_id, n AS n_counted, CAST(n_received AS BIGINT) AS n_received, n - CAST(n_received AS BIGINT) AS n_missing
FROM received LEFT JOIN counted USING (response_id)
