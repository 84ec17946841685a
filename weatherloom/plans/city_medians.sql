-- Exact medians per city name over the forecast history; nulls skipped, even
-- counts average the two middle values.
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
)
SELECT city,
       quantile_cont(temperature_2m, 0.5) AS median_temperature,
       quantile_cont(rain, 0.5) AS median_rain,
       quantile_cont(CAST(weather_code AS DOUBLE), 0.5) AS median_weather_code
FROM forecast_history
GROUP BY city
