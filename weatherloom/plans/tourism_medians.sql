-- Per-city-id medians of the forecast fact table: forecast history joined to
-- the dimension extended by archive cities; rows without an id form no group.
WITH forecast_clean AS (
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
    FROM forecast_clean
),
forecast_history AS (
    SELECT city, latitude, longitude, time, weather_code, rain, temperature_2m, cloud_cover,
           run_date, ingested_at, source_file, line
    FROM forecast_ranked WHERE rn = 1
),
dimension AS (
    SELECT city_id, city FROM dim_ville
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM dim_ville) + row_number() OVER (ORDER BY city) AS city_id, city
    FROM (SELECT DISTINCT city FROM raw_archive WHERE city NOT IN (SELECT city FROM dim_ville)) n
)
SELECT d.city_id,
       quantile_cont(f.temperature_2m, 0.5) AS median_temperature_per_city_id,
       quantile_cont(f.rain, 0.5) AS median_rain_per_city_id,
       quantile_cont(CAST(f.weather_code AS DOUBLE), 0.5) AS median_weather_code_per_city_id
FROM forecast_history f JOIN dimension d ON f.city = d.city
GROUP BY d.city_id
