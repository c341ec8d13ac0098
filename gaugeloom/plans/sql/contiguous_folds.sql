-- Every day's roughly year-long fold.
-- uses: level_changes
SELECT station_id, measured_on, CAST(ntile(k) OVER (PARTITION BY station_id ORDER BY measured_on) AS INTEGER) AS fold
FROM (SELECT *, CAST(round(n / 365) AS BIGINT) AS k FROM level_changes)
WHERE k >= 2
