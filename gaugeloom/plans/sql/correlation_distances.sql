-- The distance between the correlation rows of every two varying variables.
-- uses: weather_correlations
WITH cells AS (
    SELECT station_id, variable_a AS name, variable_b AS other, coalesce(correlation, 0) AS r
    FROM weather_correlations
    QUALIFY count(correlation) OVER (PARTITION BY station_id, variable_a) > 0
)
SELECT station_id, a.name AS variable_a, b.name AS variable_b, sqrt(sum((a.r - b.r) ^ 2)) AS distance
FROM cells AS a JOIN cells AS b USING (station_id, other)
WHERE a.name < b.name
GROUP BY ALL
