-- Ten bins of equal width over each station's levels.
-- uses: level_series
WITH levels AS (
    SELECT station_id, level, min(level) OVER (PARTITION BY station_id) AS lo,
           max(level) OVER (PARTITION BY station_id) AS hi
    FROM level_series
    WHERE level IS NOT NULL
)
SELECT station_id, bin_no, lo + bin_no * (hi - lo) / 10 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 10 AS upper_edge,
       count(*) FILTER (bin_no = if(hi = lo, 0, least(floor(10 * (level - lo) / (hi - lo) + 1e-9), 9))) AS n_days
FROM (SELECT *, CAST(unnest(range(10)) AS INTEGER) AS bin_no FROM levels)
GROUP BY ALL
