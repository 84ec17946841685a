-- The current-conditions record of each forecast response that has its five keys.
WITH classified AS (
    SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
                  OR json_type(body) <> 'OBJECT' THEN 'network_api'
             WHEN NOT list_contains(json_keys(body), 'current')
                  OR (json_type(body, '$.current') = 'OBJECT'
                      AND NOT (list_contains(json_keys(body, '$.current'), 'weather_code')
                               AND list_contains(json_keys(body, '$.current'), 'temperature_2m')
                               AND list_contains(json_keys(body, '$.current'), 'rain')
                               AND list_contains(json_keys(body, '$.current'), 'snowfall')
                               AND list_contains(json_keys(body, '$.current'), 'cloud_cover'))) THEN 'missing_field'
             WHEN json_type(body, '$.current') <> 'OBJECT' THEN 'other'
        END AS error_kind
    FROM forecast_responses
)
SELECT request_id, city, latitude, longitude,
       CAST(json_extract(body, '$.current.weather_code') AS INTEGER) AS weather_code,
       CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE) AS temperature_2m,
       CAST(json_extract(body, '$.current.rain') AS DOUBLE) AS rain,
       CAST(json_extract(body, '$.current.snowfall') AS DOUBLE) AS snowfall,
       CAST(json_extract(body, '$.current.cloud_cover') AS INTEGER) AS cloud_cover
FROM classified
WHERE error_kind IS NULL
