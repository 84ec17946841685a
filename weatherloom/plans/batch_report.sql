-- Files and rows landed per run date and dataset; datasets with nothing
-- landed on a date get zeros.
WITH counts AS (
    SELECT run_date, 'archive' AS dataset, count(DISTINCT (source_file, ingested_at)) AS files, count(*) AS rows
    FROM raw_archive GROUP BY run_date
    UNION ALL
    SELECT run_date, 'forecast', count(DISTINCT (source_file, ingested_at)), count(*)
    FROM raw_forecast GROUP BY run_date
    UNION ALL
    SELECT run_date, 'current', count(DISTINCT (source_file, ingested_at)), count(*)
    FROM raw_current GROUP BY run_date
),
grid AS (
    SELECT DISTINCT c.run_date, d.dataset
    FROM counts c, (VALUES ('archive'), ('forecast'), ('current')) d(dataset)
)
SELECT g.run_date, g.dataset, coalesce(c.files, 0) AS files, coalesce(c.rows, 0) AS rows,
       coalesce(c.files, 0) > 0 AS ok
FROM grid g LEFT JOIN counts c ON g.run_date = c.run_date AND g.dataset = c.dataset
