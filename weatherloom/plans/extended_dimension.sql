-- Saved dimension plus new archive cities, numbered after the greatest id in
-- code-point order of the name.
WITH new_cities AS (
    SELECT DISTINCT city FROM raw_archive
    WHERE city NOT IN (SELECT city FROM dim_ville)
)
SELECT city_id, city FROM dim_ville
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM dim_ville)
       + row_number() OVER (ORDER BY city) AS city_id,
       city
FROM new_cities
