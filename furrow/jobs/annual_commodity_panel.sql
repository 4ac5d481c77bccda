-- Annual survey totals side by side; of repeated measures the one loaded last.
WITH last AS (SELECT * FROM landing_observations
  WHERE value IS NOT NULL AND source_desc = 'SURVEY' AND reference_period_desc = 'YEAR' AND domain_desc = 'TOTAL' AND class_desc = 'ALL CLASSES'
    AND prodn_practice_desc = 'ALL PRODUCTION PRACTICES' AND util_practice_desc = 'ALL UTILIZATION PRACTICES' AND commodity_desc IS NOT NULL AND year IS NOT NULL
    AND (statisticcat_desc, unit_desc) IN (('AREA PLANTED', 'ACRES'), ('AREA HARVESTED', 'ACRES'), ('PRODUCTION', 'BU'), ('PRODUCTION', 'CWT'), ('PRODUCTION', '$'), ('YIELD', 'BU / ACRE'), ('YIELD', 'TONS / ACRE'))
  QUALIFY row_number() OVER (PARTITION BY commodity_desc, year, statisticcat_desc, unit_desc ORDER BY load_time DESC NULLS LAST, id DESC) = 1)
SELECT commodity_desc, year,
  max(CASE WHEN statisticcat_desc = 'AREA PLANTED' AND unit_desc = 'ACRES' THEN value END) AS area_planted,
  max(CASE WHEN statisticcat_desc = 'AREA HARVESTED' AND unit_desc = 'ACRES' THEN value END) AS area_harvested,
  max(CASE WHEN statisticcat_desc = 'PRODUCTION' AND unit_desc = 'BU' THEN value END) AS production_bu,
  max(CASE WHEN statisticcat_desc = 'PRODUCTION' AND unit_desc = 'CWT' THEN value END) AS production_cwt,
  max(CASE WHEN statisticcat_desc = 'PRODUCTION' AND unit_desc = '$' THEN value END) AS production_usd,
  max(CASE WHEN statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE' THEN value END) AS yield_bu,
  max(CASE WHEN statisticcat_desc = 'YIELD' AND unit_desc = 'TONS / ACRE' THEN value END) AS yield_tons
FROM last GROUP BY commodity_desc, year
