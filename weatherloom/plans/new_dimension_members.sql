-- Archive cities that no saved dimension row holds (exact string comparison).
SELECT DISTINCT city FROM raw_archive
WHERE city NOT IN (SELECT city FROM dim_ville)
