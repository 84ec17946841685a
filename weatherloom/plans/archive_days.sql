-- One row per day of each usable daily-archive response.
WITH classified AS (
    SELECT *, CASE WHEN status IS NULL OR status < 200 OR status > 299 OR body IS NULL OR NOT json_valid(body)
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
        END AS error_kind
    FROM archive_responses
),
arrays AS (
    SELECT request_id, city, latitude, longitude,
           CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
           CAST(json_extract(body, '$.daily.sunrise') AS VARCHAR[]) AS sr,
           CAST(json_extract(body, '$.daily.sunset') AS VARCHAR[]) AS ss,
           CAST(json_extract(body, '$.daily.rain_sum') AS DOUBLE[]) AS rs,
           CAST(json_extract(body, '$.daily.snowfall_sum') AS DOUBLE[]) AS sf,
           CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS tmin,
           CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS tmax
    FROM classified
    WHERE error_kind IS NULL
),
days AS (
    SELECT request_id, city, latitude, longitude,
           unnest(t) AS t, unnest(sr) AS sr, unnest(ss) AS ss, unnest(rs) AS rs, unnest(sf) AS sf,
           unnest(tmin) AS tmin, unnest(tmax) AS tmax
    FROM arrays
)
SELECT request_id, city, latitude, longitude,
       TRY_CAST(t AS DATE) AS date,
       TRY_CAST(replace(sr, 'T', ' ') AS TIMESTAMP) AS sunrise,
       TRY_CAST(replace(ss, 'T', ' ') AS TIMESTAMP) AS sunset,
       rs AS rain_sum, sf AS snowfall_sum, tmin AS temperature_2m_min, tmax AS temperature_2m_max
FROM days
