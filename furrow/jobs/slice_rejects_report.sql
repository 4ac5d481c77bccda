-- National slices from 2015 on that ingestion rejects.
WITH r AS (SELECT DISTINCT response_id, commodity_desc, year, status, fetched_at,
                  CASE WHEN coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.data')) = 'ARRAY' END, false) THEN json_array_length(json_extract(body, '$.data')) END AS n
           FROM feed_responses WHERE state_alpha = 'US' AND year >= 2015),
s AS (SELECT commodity_desc, year, count(*) AS n_attempts, bool_or(status = 200) AS has_ok,
             arg_max(struct_pack(v := status), (fetched_at, response_id)).v AS last_status,
             arg_max(struct_pack(v := n), (fetched_at, response_id)) FILTER (WHERE n IS NOT NULL) AS n_acc_s
      FROM r GROUP BY ALL),
s2 AS (SELECT *, n_acc_s.v AS n_acc FROM s)
SELECT commodity_desc, year,
       CASE WHEN NOT coalesce(has_ok, false) THEN 'failed' WHEN n_acc IS NULL THEN 'undecodable' ELSE 'oversize' END AS reason,
       n_attempts, last_status
FROM s2 WHERE NOT coalesce(has_ok, false) OR n_acc IS NULL OR n_acc >= 50000
