-- Parameters of the geocoding, archive and forecast calls of every active
-- location, as of the latest geocoding run date; archive and forecast calls
-- use the first match of the location's latest usable geocoding response.
WITH usable AS (
    SELECT location_id, requested_at, request_id,
        CAST(json_extract(body, '$.results[0].latitude') AS DOUBLE) AS lat,
        CAST(json_extract(body, '$.results[0].longitude') AS DOUBLE) AS lon
    FROM (SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
                  OR json_type(body) <> 'OBJECT' THEN 'network_api'
             WHEN NOT list_contains(json_keys(body), 'results') THEN 'missing_field'
             WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
                  AND json_type(body, '$.results[0]') = 'OBJECT'
                  AND NOT (list_contains(json_keys(body, '$.results[0]'), 'name')
                           AND list_contains(json_keys(body, '$.results[0]'), 'latitude')
                           AND list_contains(json_keys(body, '$.results[0]'), 'longitude')) THEN 'missing_field'
             WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.results') = 0
                  OR json_type(body, '$.results[0]') IS DISTINCT FROM 'OBJECT' THEN 'other'
        END AS err FROM geocode_responses) g
    WHERE err IS NULL
),
latest AS (
    SELECT location_id, lat, lon,
           row_number() OVER (PARTITION BY location_id ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM usable
),
active AS (SELECT location_id, city FROM locations WHERE active),
located AS (
    SELECT a.location_id, CAST(l.lat AS VARCHAR) AS lat, CAST(l.lon AS VARCHAR) AS lon
    FROM active a JOIN latest l ON a.location_id = l.location_id AND l.rn = 1
),
as_of AS (SELECT strftime(max(run_date), '%Y-%m-%d') AS d FROM geocode_responses)
SELECT location_id, 'geocode' AS call, 'name' AS param, city AS value FROM active
UNION ALL SELECT location_id, 'geocode', 'count', '10' FROM active
UNION ALL SELECT location_id, 'geocode', 'language', 'end' FROM active
UNION ALL SELECT location_id, 'geocode', 'format', 'json' FROM active
UNION ALL SELECT location_id, 'archive', 'latitude', lat FROM located
UNION ALL SELECT location_id, 'archive', 'longitude', lon FROM located
UNION ALL SELECT location_id, 'archive', 'start_date', '2023-01-01' FROM located
UNION ALL SELECT location_id, 'archive', 'end_date', (SELECT d FROM as_of) FROM located
UNION ALL SELECT location_id, 'archive', 'daily', 'temperature_2m_max,temperature_2m_min,wind_speed_10m_max,sunrise,sunset,rain_sum,snowfall_sum,cloud_cover_min,cloud_cover_max' FROM located
UNION ALL SELECT location_id, 'archive', 'timezone', 'Europe/Moscow' FROM located
UNION ALL SELECT location_id, 'forecast', 'latitude', lat FROM located
UNION ALL SELECT location_id, 'forecast', 'longitude', lon FROM located
UNION ALL SELECT location_id, 'forecast', 'current', 'temperature_2m,relative_humidity_2m,wind_speed_10m,rain,precipitation,snowfall,showers,cloud_cover,weather_code' FROM located
UNION ALL SELECT location_id, 'forecast', 'hourly', 'rain,showers,snowfall,temperature_2m,relative_humidity_2m,cloud_cover,weather_code' FROM located
UNION ALL SELECT location_id, 'forecast', 'timezone', 'Europe/Moscow' FROM located
UNION ALL SELECT location_id, 'forecast', 'forecast_days', '5' FROM located
