-- The occurring classes of equal width of each station's level changes.
-- uses: level_changes
WITH labelled AS (
    SELECT station_id, min(v) OVER (PARTITION BY station_id) AS lo, max(v) OVER (PARTITION BY station_id) AS hi,
           CAST(if(hi = lo, 0, least(floor(8 * (v - lo) / (hi - lo) + 1e-9), 7)) AS INTEGER) AS label
    FROM level_changes
)
SELECT station_id, label, lo + (label + 0.5) * (hi - lo) / 8 AS midpoint, count(*) AS n_days FROM labelled GROUP BY ALL
