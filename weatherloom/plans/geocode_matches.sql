-- First match of each usable geocoding response.
WITH classified AS (
    SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
                  OR json_type(body) <> 'OBJECT' THEN 'network_api'
             WHEN NOT list_contains(json_keys(body), 'results') THEN 'missing_field'
             WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
                  AND json_type(body, '$.results[0]') = 'OBJECT'
                  AND NOT (list_contains(json_keys(body, '$.results[0]'), 'name')
                           AND list_contains(json_keys(body, '$.results[0]'), 'latitude')
                           AND list_contains(json_keys(body, '$.results[0]'), 'longitude')) THEN 'missing_field'
             WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.results') = 0
                  OR json_type(body, '$.results[0]') IS DISTINCT FROM 'OBJECT' THEN 'other'
        END AS error_kind
    FROM geocode_responses
)
SELECT request_id, location_id, city,
       json_extract_string(body, '$.results[0].name') AS matched_name,
       CAST(json_extract(body, '$.results[0].latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(body, '$.results[0].longitude') AS DOUBLE) AS longitude
FROM classified
WHERE error_kind IS NULL
