-- Outcome of each location and run date with a geocoding response: the latest
-- response of each call kind is classified, and the first failure in the
-- order geocode, archive, forecast is reported (a missing call is 'other').
WITH geo AS (
    SELECT location_id, run_date,
        CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
                  OR json_type(body) <> 'OBJECT' THEN 'network_api'
             WHEN NOT list_contains(json_keys(body), 'results') THEN 'missing_field'
             WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
                  AND json_type(body, '$.results[0]') = 'OBJECT'
                  AND NOT (list_contains(json_keys(body, '$.results[0]'), 'name')
                           AND list_contains(json_keys(body, '$.results[0]'), 'latitude')
                           AND list_contains(json_keys(body, '$.results[0]'), 'longitude')) THEN 'missing_field'
             WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.results') = 0
                  OR json_type(body, '$.results[0]') IS DISTINCT FROM 'OBJECT' THEN 'other'
        END AS err,
        row_number() OVER (PARTITION BY location_id, run_date ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM geocode_responses
),
arc AS (
    SELECT location_id, run_date,
        CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
                  OR json_type(body) <> 'OBJECT' THEN 'network_api'
             WHEN NOT list_contains(json_keys(body), 'daily') THEN 'missing_field'
             WHEN json_type(body, '$.daily') = 'OBJECT'
                  AND NOT (list_contains(json_keys(body, '$.daily'), 'time')
                           AND list_contains(json_keys(body, '$.daily'), 'sunrise')
                           AND list_contains(json_keys(body, '$.daily'), 'sunset')
                           AND list_contains(json_keys(body, '$.daily'), 'rain_sum')
                           AND list_contains(json_keys(body, '$.daily'), 'snowfall_sum')
                           AND list_contains(json_keys(body, '$.daily'), 'temperature_2m_min')
                           AND list_contains(json_keys(body, '$.daily'), 'temperature_2m_max')) THEN 'missing_field'
             WHEN json_type(body, '$.daily') <> 'OBJECT'
                  OR json_type(body, '$.daily.time') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.daily.sunrise') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.daily.sunset') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.daily.rain_sum') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.daily.snowfall_sum') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.daily.temperature_2m_min') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.daily.temperature_2m_max') IS DISTINCT FROM 'ARRAY'
                  OR json_array_length(body, '$.daily.sunrise') <> json_array_length(body, '$.daily.time')
                  OR json_array_length(body, '$.daily.sunset') <> json_array_length(body, '$.daily.time')
                  OR json_array_length(body, '$.daily.rain_sum') <> json_array_length(body, '$.daily.time')
                  OR json_array_length(body, '$.daily.snowfall_sum') <> json_array_length(body, '$.daily.time')
                  OR json_array_length(body, '$.daily.temperature_2m_min') <> json_array_length(body, '$.daily.time')
                  OR json_array_length(body, '$.daily.temperature_2m_max') <> json_array_length(body, '$.daily.time')
                  THEN 'other'
        END AS err,
        row_number() OVER (PARTITION BY location_id, run_date ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM archive_responses
),
fc AS (
    SELECT location_id, run_date,
        CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
                  OR json_type(body) <> 'OBJECT' THEN 'network_api'
             WHEN NOT list_contains(json_keys(body), 'hourly')
                  OR (json_type(body, '$.hourly') = 'OBJECT'
                      AND NOT (list_contains(json_keys(body, '$.hourly'), 'time')
                               AND list_contains(json_keys(body, '$.hourly'), 'weather_code')
                               AND list_contains(json_keys(body, '$.hourly'), 'rain')
                               AND list_contains(json_keys(body, '$.hourly'), 'temperature_2m')
                               AND list_contains(json_keys(body, '$.hourly'), 'cloud_cover')))
                  OR NOT list_contains(json_keys(body), 'current')
                  OR (json_type(body, '$.current') = 'OBJECT'
                      AND NOT (list_contains(json_keys(body, '$.current'), 'weather_code')
                               AND list_contains(json_keys(body, '$.current'), 'temperature_2m')
                               AND list_contains(json_keys(body, '$.current'), 'rain')
                               AND list_contains(json_keys(body, '$.current'), 'snowfall')
                               AND list_contains(json_keys(body, '$.current'), 'cloud_cover'))) THEN 'missing_field'
             WHEN json_type(body, '$.hourly') <> 'OBJECT'
                  OR json_type(body, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.weather_code') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.rain') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.cloud_cover') IS DISTINCT FROM 'ARRAY'
                  OR json_array_length(body, '$.hourly.weather_code') <> json_array_length(body, '$.hourly.time')
                  OR json_array_length(body, '$.hourly.rain') <> json_array_length(body, '$.hourly.time')
                  OR json_array_length(body, '$.hourly.temperature_2m') <> json_array_length(body, '$.hourly.time')
                  OR json_array_length(body, '$.hourly.cloud_cover') <> json_array_length(body, '$.hourly.time')
                  OR json_type(body, '$.current') <> 'OBJECT' THEN 'other'
        END AS err,
        row_number() OVER (PARTITION BY location_id, run_date ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM forecast_responses
),
joined AS (
    SELECT g.location_id, g.run_date, g.err AS geo_err,
           CASE WHEN a.location_id IS NULL THEN 'other' ELSE a.err END AS arc_err,
           CASE WHEN f.location_id IS NULL THEN 'other' ELSE f.err END AS fc_err
    FROM (SELECT * FROM geo WHERE rn = 1) g
    LEFT JOIN (SELECT * FROM arc WHERE rn = 1) a ON g.location_id = a.location_id AND g.run_date = a.run_date
    LEFT JOIN (SELECT * FROM fc WHERE rn = 1) f ON g.location_id = f.location_id AND g.run_date = f.run_date
)
SELECT location_id, run_date,
       geo_err IS NULL AND arc_err IS NULL AND fc_err IS NULL AS ok,
       CASE WHEN geo_err IS NOT NULL THEN 'geocode' WHEN arc_err IS NOT NULL THEN 'archive'
            WHEN fc_err IS NOT NULL THEN 'forecast' END AS failed_call,
       coalesce(geo_err, arc_err, fc_err) AS error_kind
FROM joined
