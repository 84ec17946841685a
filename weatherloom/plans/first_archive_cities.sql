-- First three archive cities: each distinct row sits at its last occurrence in
-- file order, and a city appears at its earliest-placed row.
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
placed AS (
    SELECT city, latitude, longitude, date, sunrise, sunset, rain_sum, snowfall_sum,
           temperature_2m_min, temperature_2m_max,
           max((run_date, ingested_at, source_file, line)) AS pos
    FROM archive_clean
    GROUP BY ALL
),
firsts AS (SELECT city, min(pos) AS first_pos FROM placed GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY first_pos) AS INTEGER) AS rank, city
FROM firsts ORDER BY first_pos LIMIT 3
