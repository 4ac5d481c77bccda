-- Response a load uses for each slice.
WITH ok AS (SELECT DISTINCT response_id, commodity_desc, year, state_alpha, fetched_at, attempt,
                   CASE WHEN coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data')) = 'ARRAY' END, false) THEN json_array_length(json_extract(body, '$.data')) END AS n
            FROM feed_responses WHERE coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data')) = 'ARRAY' END, false))
SELECT commodity_desc, year, state_alpha, arg_max(struct_pack(v := response_id), (fetched_at, response_id)).v AS response_id,
       max(fetched_at) AS fetched_at, arg_max(struct_pack(v := attempt), (fetched_at, response_id)).v AS attempt,
       CAST(arg_max(struct_pack(v := n), (fetched_at, response_id)).v AS BIGINT) AS n_records
FROM ok GROUP BY ALL
