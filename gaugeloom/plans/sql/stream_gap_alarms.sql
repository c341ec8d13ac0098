-- The runs of days without a level after each station's first one.
-- uses: station_days
WITH covered AS (
    SELECT *, lead(measured_on) OVER (PARTITION BY station_id ORDER BY measured_on) AS next_day
    FROM station_days
    WHERE level IS NOT NULL
), gaps AS (
    SELECT station_id, measured_on + 1 AS gap_start,
           coalesce(next_day - 1, (SELECT max(measured_on) FROM station_days)) AS gap_end, next_day IS NULL AS is_open
    FROM covered
)
SELECT station_id, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS n_days, is_open
FROM gaps
WHERE gap_start <= gap_end
