-- National figures against their states, and figures over all domains against each other domain.
WITH cleaned AS (SELECT doc_id AS id, load_time, unit_desc, short_desc, source_desc, prodn_practice_desc, util_practice_desc, reference_period_desc, agg_level_desc, location_desc, domain_desc, domaincat_desc,
  TRY_CAST(NULLIF(regexp_extract(trim(s.year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS year,
  CASE WHEN regexp_full_match(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '[+-]?inf(inity)?') THEN TRY_CAST(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS FLOAT) WHEN regexp_full_match(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?') THEN TRY_CAST(replace(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ',', '') AS FLOAT) END AS value
  FROM staged_observations s WHERE NOT (coalesce(value_text, cv_percent_text, source_desc, sector_desc, group_desc, commodity_desc, class_desc, prodn_practice_desc, util_practice_desc, statisticcat_desc, unit_desc, short_desc, domain_desc, domaincat_desc, agg_level_desc, location_desc, country_code, country_name, state_alpha, state_ansi, state_fips_code, state_name, asd_code, asd_desc, county_ansi, county_code, county_name, congr_district_code, region_desc, watershed_code, watershed_desc, zip_5, s.year, freq_desc, begin_code, end_code, reference_period_desc, week_ending, load_time) IS NULL) AND commodity_key IS NOT NULL AND commodity_key NOT IN (SELECT commodity_key FROM commodity_exclusions) AND value_text IS NOT NULL AND NOT contains(value_text, '(') AND cv_percent_text IS NOT NULL AND NOT contains(cv_percent_text, '(')),
figure AS (SELECT * FROM cleaned WHERE isfinite(value) AND year IS NOT NULL AND unit_desc IN ('ACRES', 'BU', 'CWT', 'HEAD', 'OPERATIONS', '$')
  QUALIFY row_number() OVER (PARTITION BY short_desc, source_desc, prodn_practice_desc, util_practice_desc, reference_period_desc, year, agg_level_desc, location_desc, domain_desc, domaincat_desc ORDER BY load_time DESC NULLS LAST, id DESC) = 1),
pair AS (
  SELECT t.id, 'STATE' AS breakdown, t.value, p.value AS part FROM figure t JOIN figure p ON p.short_desc IS NOT DISTINCT FROM t.short_desc AND p.source_desc IS NOT DISTINCT FROM t.source_desc AND p.prodn_practice_desc IS NOT DISTINCT FROM t.prodn_practice_desc AND p.util_practice_desc IS NOT DISTINCT FROM t.util_practice_desc AND p.reference_period_desc IS NOT DISTINCT FROM t.reference_period_desc AND p.year IS NOT DISTINCT FROM t.year AND p.domain_desc IS NOT DISTINCT FROM t.domain_desc AND p.domaincat_desc IS NOT DISTINCT FROM t.domaincat_desc
  WHERE t.agg_level_desc = 'NATIONAL' AND p.agg_level_desc = 'STATE'
  UNION ALL
  SELECT t.id, p.domain_desc, t.value, p.value FROM figure t JOIN figure p ON p.short_desc IS NOT DISTINCT FROM t.short_desc AND p.source_desc IS NOT DISTINCT FROM t.source_desc AND p.prodn_practice_desc IS NOT DISTINCT FROM t.prodn_practice_desc AND p.util_practice_desc IS NOT DISTINCT FROM t.util_practice_desc AND p.reference_period_desc IS NOT DISTINCT FROM t.reference_period_desc AND p.year IS NOT DISTINCT FROM t.year AND p.agg_level_desc IS NOT DISTINCT FROM t.agg_level_desc AND p.location_desc IS NOT DISTINCT FROM t.location_desc
  WHERE t.domain_desc = 'TOTAL' AND p.domain_desc <> 'TOTAL')
SELECT id, breakdown, value, count(*) AS n_parts, sum(part::DOUBLE) AS parts_sum, CASE WHEN value <> 0 THEN sum(part::DOUBLE) / value::DOUBLE END AS parts_share
FROM pair GROUP BY id, breakdown, value
