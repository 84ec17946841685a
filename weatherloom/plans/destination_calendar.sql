-- Mean daily comfort per city and ISO week of the year over the latest archive
-- values per place and day: temperature score of the maximum (1 inside 20-26 C,
-- falling to 0 at 10 C outside) weighted 0.5 and dry day (rain under 1 mm)
-- weighted 0.25, missing readings left out.
WITH latest AS (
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
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, latitude, longitude, date
        ORDER BY run_date DESC, ingested_at DESC, source_file DESC, line DESC) AS rn
    FROM archive_clean
)
SELECT * FROM ranked WHERE rn = 1

),
scored AS (
    SELECT city, date,
           CASE WHEN temperature_2m_max IS NULL THEN NULL
                ELSE greatest(1.0 - greatest(20.0 - temperature_2m_max, temperature_2m_max - 26.0, 0.0) / 10.0, 0.0) END AS t_score,
           CASE WHEN rain_sum IS NULL THEN NULL WHEN rain_sum < 1.0 THEN 1.0 ELSE 0.0 END AS r_score
    FROM latest
)
SELECT city, CAST(weekofyear(date) AS INTEGER) AS week, count(*) AS days,
       avg(CASE WHEN t_score IS NULL AND r_score IS NULL THEN NULL
                ELSE (coalesce(t_score * 0.5, 0.0) + coalesce(r_score * 0.25, 0.0))
                     / ((CASE WHEN t_score IS NULL THEN 0.0 ELSE 0.5 END) + (CASE WHEN r_score IS NULL THEN 0.0 ELSE 0.25 END)) END) AS comfort
FROM scored
GROUP BY city, weekofyear(date)
