-- Null days per station and column.
-- uses: fused_cells
SELECT *, CAST(sum(n_missing) OVER (PARTITION BY station_id) AS BIGINT) AS station_missing,
       station_missing = 0 AS is_complete
FROM (SELECT station_id, name AS column_name, count(*) - count(value) AS n_missing
      FROM fused_cells WHERE is_own GROUP BY ALL)
