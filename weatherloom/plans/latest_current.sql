-- Each city name's last landed current reading in file order.
WITH current_clean AS (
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
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city ORDER BY run_date DESC, ingested_at DESC, source_file DESC, line DESC) AS rn
    FROM current_clean
)
SELECT city, latitude, longitude, weather_code, temperature_2m, rain, snowfall, cloud_cover, run_date, ingested_at
FROM ranked WHERE rn = 1
