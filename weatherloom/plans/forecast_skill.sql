-- Forecast error of daily maximum temperature per city and lead time: each run's
-- latest landing per hour, daily maxima per place, places sharing a name averaged;
-- observed maxima from the latest archive values per place and day, averaged per
-- city and day.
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
per_run AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, latitude, longitude, time, run_date
        ORDER BY ingested_at DESC, source_file DESC, line DESC) AS rn
    FROM forecast_clean
),
place_max AS (
    SELECT city, latitude, longitude, run_date, CAST(time AS DATE) AS day, max(temperature_2m) AS forecast_max
    FROM per_run WHERE rn = 1
    GROUP BY city, latitude, longitude, run_date, CAST(time AS DATE)
),
forecast AS (
    SELECT city, run_date, day, avg(forecast_max) AS forecast_max FROM place_max GROUP BY city, run_date, day
),
archive_latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, latitude, longitude, date
        ORDER BY run_date DESC, ingested_at DESC, source_file DESC, line DESC) AS rn
    FROM archive_clean
),
observed AS (
    SELECT city, date AS day, avg(temperature_2m_max) AS observed_max
    FROM archive_latest WHERE rn = 1 GROUP BY city, date
),
paired AS (
    SELECT f.city, f.run_date, f.day, f.forecast_max - o.observed_max AS err
    FROM forecast f JOIN observed o ON f.city = o.city AND f.day = o.day
    WHERE f.forecast_max IS NOT NULL AND o.observed_max IS NOT NULL
)
SELECT city, CAST(datediff('day', run_date, day) AS INTEGER) AS lead_days, count(*) AS days,
       avg(err) AS bias, avg(abs(err)) AS mean_abs_error
FROM paired
GROUP BY city, datediff('day', run_date, day)
