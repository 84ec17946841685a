-- Row and data-column counts of the three histories.
WITH archive_clean AS (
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
current_clean AS (
    SELECT city,
           CASE WHEN (NOT isfinite(latitude) AND NOT isinf(latitude)) THEN NULL WHEN latitude = 0 THEN 0.0 ELSE latitude END AS latitude,
           CASE WHEN (NOT isfinite(longitude) AND NOT isinf(longitude)) THEN NULL WHEN longitude = 0 THEN 0.0 ELSE longitude END AS longitude,
           weather_code,
           CASE WHEN (NOT isfinite(temperature_2m) AND NOT isinf(temperature_2m)) THEN NULL WHEN temperature_2m = 0 THEN 0.0 ELSE temperature_2m END AS temperature_2m,
           CASE WHEN (NOT isfinite(rain) AND NOT isinf(rain)) THEN NULL WHEN rain = 0 THEN 0.0 ELSE rain END AS rain,
           CASE WHEN (NOT isfinite(snowfall) AND NOT isinf(snowfall)) THEN NULL WHEN snowfall = 0 THEN 0.0 ELSE snowfall END AS snowfall,
           cloud_cover, run_date, ingested_at, source_file, line
    FROM raw_current
),
archive_history AS (
    SELECT DISTINCT city, latitude, longitude, date, sunrise, sunset, rain_sum, snowfall_sum,
           temperature_2m_min, temperature_2m_max
    FROM archive_clean
),
forecast_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, latitude, longitude, weather_code, rain, temperature_2m, cloud_cover
        ORDER BY run_date DESC, ingested_at DESC, source_file DESC, line DESC) AS rn
    FROM forecast_clean
),
forecast_history AS (
    SELECT city, latitude, longitude, time, weather_code, rain, temperature_2m, cloud_cover,
           run_date, ingested_at, source_file, line
    FROM forecast_ranked WHERE rn = 1
),
current_history AS (
    SELECT DISTINCT city, latitude, longitude, weather_code, temperature_2m, rain, snowfall, cloud_cover
    FROM current_clean
)
SELECT 'archive' AS history, count(*) AS rows, 10 AS columns FROM archive_history
UNION ALL SELECT 'forecast', count(*), 8 FROM forecast_history
UNION ALL SELECT 'current', count(*), 8 FROM current_history
