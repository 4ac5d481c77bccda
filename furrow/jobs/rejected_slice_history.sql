-- Rejections of each slice in order, from the last report of every load.
SELECT commodity_desc, year, load_id, reported_at, reason,
  CAST(dense_rank() OVER (PARTITION BY commodity_desc, year ORDER BY reported_at, load_id) AS INTEGER) AS rejection_no
FROM (SELECT DISTINCT commodity_desc, year, load_id, reported_at, reason FROM reject_reports
  WHERE (load_id, reported_at) IN (SELECT load_id, max(reported_at) FROM reject_reports GROUP BY load_id))
