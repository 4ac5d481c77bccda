-- Relative errors of forecasts against the final annual figure, by statistic and forecast.
WITH latest AS (SELECT short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, year, reference_period_desc, value::DOUBLE AS value FROM landing_observations WHERE isfinite(value) AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY short_desc, domaincat_desc, location_desc, prodn_practice_desc, util_practice_desc, source_desc, year, reference_period_desc ORDER BY load_time DESC NULLS LAST, id DESC NULLS LAST) = 1),
final AS (SELECT * FROM latest WHERE reference_period_desc = 'YEAR' AND value <> 0),
error AS (SELECT f.short_desc, p.reference_period_desc AS forecast, 100 * (p.value - f.value) / f.value AS error FROM final f JOIN latest p
  ON f.short_desc IS NOT DISTINCT FROM p.short_desc AND f.domaincat_desc IS NOT DISTINCT FROM p.domaincat_desc AND f.location_desc IS NOT DISTINCT FROM p.location_desc AND f.prodn_practice_desc IS NOT DISTINCT FROM p.prodn_practice_desc
  AND f.util_practice_desc IS NOT DISTINCT FROM p.util_practice_desc AND f.source_desc IS NOT DISTINCT FROM p.source_desc AND f.year = p.year
  WHERE starts_with(p.reference_period_desc, 'YEAR - ') AND ends_with(p.reference_period_desc, ' FORECAST'))
SELECT short_desc, forecast, count(*) AS n_figures, avg(error) AS mean_pct_error, avg(abs(error)) AS mean_abs_pct_error FROM error GROUP BY ALL
