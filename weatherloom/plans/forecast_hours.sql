-- One row per hour of each forecast response with usable hourly arrays.
WITH classified AS (
    SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
                  OR json_type(body) <> 'OBJECT' THEN 'network_api'
             WHEN NOT list_contains(json_keys(body), 'hourly')
                  OR (json_type(body, '$.hourly') = 'OBJECT'
                      AND NOT (list_contains(json_keys(body, '$.hourly'), 'time')
                               AND list_contains(json_keys(body, '$.hourly'), 'weather_code')
                               AND list_contains(json_keys(body, '$.hourly'), 'rain')
                               AND list_contains(json_keys(body, '$.hourly'), 'temperature_2m')
                               AND list_contains(json_keys(body, '$.hourly'), 'cloud_cover'))) THEN 'missing_field'
             WHEN json_type(body, '$.hourly') <> 'OBJECT'
                  OR json_type(body, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.weather_code') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.rain') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
                  OR json_type(body, '$.hourly.cloud_cover') IS DISTINCT FROM 'ARRAY'
                  OR json_array_length(body, '$.hourly.weather_code') <> json_array_length(body, '$.hourly.time')
                  OR json_array_length(body, '$.hourly.rain') <> json_array_length(body, '$.hourly.time')
                  OR json_array_length(body, '$.hourly.temperature_2m') <> json_array_length(body, '$.hourly.time')
                  OR json_array_length(body, '$.hourly.cloud_cover') <> json_array_length(body, '$.hourly.time') THEN 'other'
        END AS error_kind
    FROM forecast_responses
),
arrays AS (
    SELECT request_id, city, latitude, longitude,
           CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
           CAST(json_extract(body, '$.hourly.weather_code') AS INTEGER[]) AS wc,
           CAST(json_extract(body, '$.hourly.rain') AS DOUBLE[]) AS r,
           CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS tp,
           CAST(json_extract(body, '$.hourly.cloud_cover') AS INTEGER[]) AS cc
    FROM classified
    WHERE error_kind IS NULL
),
hours AS (
    SELECT request_id, city, latitude, longitude,
           unnest(t) AS t, unnest(wc) AS wc, unnest(r) AS r, unnest(tp) AS tp, unnest(cc) AS cc
    FROM arrays
)
SELECT request_id, city, latitude, longitude,
       TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) AS time,
       wc AS weather_code, r AS rain, tp AS temperature_2m, cc AS cloud_cover
FROM hours
