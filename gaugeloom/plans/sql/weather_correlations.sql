-- Pearson's r for every pair of a station's variables, over their common days.
-- uses: fused_cells
WITH variables AS (SELECT * FROM fused_cells WHERE is_own AND name != 'level'),
pairs AS (
    SELECT station_id, a.name AS variable_a, b.name AS variable_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM variables AS a JOIN variables AS b USING (station_id, measured_on)
)
SELECT station_id, variable_a, variable_b, count(x) AS n_days,
       if(least(max(x) - min(x), max(y) - min(y)) >= 1e-9, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
