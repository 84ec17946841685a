-- Per place and forecast day, from the latest forecast of each hour.
WITH latest AS (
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
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, latitude, longitude, time
        ORDER BY run_date DESC, ingested_at DESC, source_file DESC, line DESC) AS rn
    FROM forecast_clean
)
SELECT city, latitude, longitude, time, weather_code, rain, temperature_2m, cloud_cover, run_date
FROM ranked WHERE rn = 1

)
SELECT city, latitude, longitude, CAST(time AS DATE) AS day, count(*) AS hours,
       min(temperature_2m) AS temperature_min, max(temperature_2m) AS temperature_max,
       sum(rain) AS rain_total, avg(cloud_cover) AS mean_cloud_cover, max(weather_code) AS worst_weather_code
FROM latest
GROUP BY city, latitude, longitude, CAST(time AS DATE)
