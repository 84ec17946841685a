-- Current history with city replaced by the id of every equal dimension city.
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
current_history AS (
    SELECT DISTINCT city, latitude, longitude, weather_code, temperature_2m, rain, snowfall, cloud_cover
    FROM current_clean
),
dimension AS (
    SELECT city_id, city FROM dim_ville
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM dim_ville) + row_number() OVER (ORDER BY city) AS city_id, city
    FROM (SELECT DISTINCT city FROM raw_archive WHERE city NOT IN (SELECT city FROM dim_ville)) n
)
SELECT c.latitude, c.longitude, c.weather_code, c.temperature_2m, c.rain, c.snowfall, c.cloud_cover, d.city_id
FROM current_history c LEFT JOIN dimension d ON c.city = d.city
