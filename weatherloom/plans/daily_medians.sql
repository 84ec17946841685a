-- Per-city-id medians after the daily job for the latest run date on which all
-- three datasets landed: histories over rows up to that date, the saved
-- dimension extended by that archive history's cities in code-point order.
WITH complete_dates AS (
    SELECT run_date FROM raw_archive
    INTERSECT SELECT run_date FROM raw_forecast
    INTERSECT SELECT run_date FROM raw_current
),
day AS (SELECT max(run_date) AS d FROM complete_dates),
archive_clean AS (
    SELECT city,
           CASE WHEN (NOT isfinite(latitude) AND NOT isinf(latitude)) THEN NULL WHEN latitude = 0 THEN 0.0 ELSE latitude END AS latitude,
           CASE WHEN (NOT isfinite(longitude) AND NOT isinf(longitude)) THEN NULL WHEN longitude = 0 THEN 0.0 ELSE longitude END AS longitude,
           date, sunrise, sunset,
           CASE WHEN (NOT isfinite(rain_sum) AND NOT isinf(rain_sum)) THEN NULL WHEN rain_sum = 0 THEN 0.0 ELSE rain_sum END AS rain_sum,
           CASE WHEN (NOT isfinite(snowfall_sum) AND NOT isinf(snowfall_sum)) THEN NULL WHEN snowfall_sum = 0 THEN 0.0 ELSE snowfall_sum END AS snowfall_sum,
           CASE WHEN (NOT isfinite(temperature_2m_min) AND NOT isinf(temperature_2m_min)) THEN NULL WHEN temperature_2m_min = 0 THEN 0.0 ELSE temperature_2m_min END AS temperature_2m_min,
           CASE WHEN (NOT isfinite(temperature_2m_max) AND NOT isinf(temperature_2m_max)) THEN NULL WHEN temperature_2m_max = 0 THEN 0.0 ELSE temperature_2m_max END AS temperature_2m_max,
           run_date, ingested_at, source_file, line
    FROM raw_archive
),
forecast_clean AS (
    SELECT city,
           CASE WHEN (NOT isfinite(latitude) AND NOT isinf(latitude)) THEN NULL WHEN latitude = 0 THEN 0.0 ELSE latitude END AS latitude,
           CASE WHEN (NOT isfinite(longitude) AND NOT isinf(longitude)) THEN NULL WHEN longitude = 0 THEN 0.0 ELSE longitude END AS longitude,
           time, weather_code,
           CASE WHEN (NOT isfinite(rain) AND NOT isinf(rain)) THEN NULL WHEN rain = 0 THEN 0.0 ELSE rain END AS rain,
           CASE WHEN (NOT isfinite(temperature_2m) AND NOT isinf(temperature_2m)) THEN NULL WHEN temperature_2m = 0 THEN 0.0 ELSE temperature_2m END AS temperature_2m,
           cloud_cover, run_date, ingested_at, source_file, line
    FROM raw_forecast
),
forecast_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, latitude, longitude, weather_code, rain, temperature_2m, cloud_cover
        ORDER BY run_date DESC, ingested_at DESC, source_file DESC, line DESC) AS rn
    FROM forecast_clean WHERE run_date <= (SELECT d FROM day)
),
forecast_history AS (SELECT * FROM forecast_ranked WHERE rn = 1),
archive_cities AS (
    SELECT DISTINCT city FROM archive_clean WHERE run_date <= (SELECT d FROM day)
),
dimension AS (
    SELECT city_id, city FROM dim_ville
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM dim_ville) + row_number() OVER (ORDER BY city) AS city_id, city
    FROM (SELECT city FROM archive_cities WHERE city NOT IN (SELECT city FROM dim_ville)) n
)
SELECT d.city_id,
       quantile_cont(f.temperature_2m, 0.5) AS median_temperature_per_city_id,
       quantile_cont(f.rain, 0.5) AS median_rain_per_city_id,
       quantile_cont(CAST(f.weather_code AS DOUBLE), 0.5) AS median_weather_code_per_city_id
FROM forecast_history f JOIN dimension d ON f.city = d.city
GROUP BY d.city_id
