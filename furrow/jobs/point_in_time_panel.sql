-- Prices with the annual totals loaded before them; of several the one loaded last.
WITH fact AS (SELECT * FROM landing_observations
  WHERE value IS NOT NULL AND source_desc = 'SURVEY' AND reference_period_desc = 'YEAR' AND domain_desc = 'TOTAL' AND class_desc = 'ALL CLASSES'
    AND prodn_practice_desc = 'ALL PRODUCTION PRACTICES' AND util_practice_desc = 'ALL UTILIZATION PRACTICES')
SELECT p.id, p.commodity_desc, p.year, p.unit_desc, p.load_time, p.value AS price,
  arg_max(f.value, (f.load_time, f.id)) FILTER (f.statisticcat_desc = 'AREA PLANTED' AND f.unit_desc = 'ACRES') AS area_planted,
  arg_max(f.value, (f.load_time, f.id)) FILTER (f.statisticcat_desc = 'AREA HARVESTED' AND f.unit_desc = 'ACRES') AS area_harvested,
  arg_max(f.value, (f.load_time, f.id)) FILTER (f.statisticcat_desc = 'PRODUCTION' AND f.unit_desc = 'BU') AS production_bu,
  arg_max(f.value, (f.load_time, f.id)) FILTER (f.statisticcat_desc = 'PRODUCTION' AND f.unit_desc = 'CWT') AS production_cwt,
  arg_max(f.value, (f.load_time, f.id)) FILTER (f.statisticcat_desc = 'PRODUCTION' AND f.unit_desc = '$') AS production_usd,
  arg_max(f.value, (f.load_time, f.id)) FILTER (f.statisticcat_desc = 'YIELD' AND f.unit_desc = 'BU / ACRE') AS yield_bu,
  arg_max(f.value, (f.load_time, f.id)) FILTER (f.statisticcat_desc = 'YIELD' AND f.unit_desc = 'TONS / ACRE') AS yield_tons
FROM landing_observations p LEFT JOIN fact f ON f.commodity_desc = p.commodity_desc AND f.year = p.year AND f.load_time < p.load_time
WHERE p.statisticcat_desc = 'PRICE RECEIVED' AND p.value IS NOT NULL
GROUP BY p.id, p.commodity_desc, p.year, p.unit_desc, p.load_time, p.value
