-- Per archive city: non-null counts of the plotted measures; the
-- archive has no rain column, so rain is absent.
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
archive_history AS (
    SELECT DISTINCT city, latitude, longitude, date, sunrise, sunset, rain_sum, snowfall_sum,
           temperature_2m_min, temperature_2m_max
    FROM archive_clean
),
counts AS (
    SELECT city, count(temperature_2m_min) AS n_min, count(temperature_2m_max) AS n_max
    FROM archive_history GROUP BY city
)
SELECT city, 'temperature_2m_min' AS measure, n_min AS n,
       CASE WHEN n_min > 0 THEN 'data' ELSE 'no_data' END AS status FROM counts
UNION ALL
SELECT city, 'temperature_2m_max', n_max, CASE WHEN n_max > 0 THEN 'data' ELSE 'no_data' END FROM counts
UNION ALL
SELECT city, 'rain', CAST(0 AS BIGINT), 'absent' FROM counts
