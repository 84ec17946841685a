-- Dimension after replaying every run date on which all three datasets
-- landed: new archive cities numbered after the saved maximum by the first
-- such date they appear on, then by code point.
WITH complete_dates AS (
    SELECT run_date FROM raw_archive
    INTERSECT SELECT run_date FROM raw_forecast
    INTERSECT SELECT run_date FROM raw_current
),
firsts AS (
    SELECT city, min(run_date) AS first_date
    FROM raw_archive
    WHERE run_date IN (SELECT run_date FROM complete_dates)
      AND city NOT IN (SELECT city FROM dim_ville)
    GROUP BY city
)
SELECT city_id, city FROM dim_ville
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM dim_ville) + row_number() OVER (ORDER BY first_date, city) AS city_id, city
FROM firsts
