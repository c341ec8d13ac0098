-- The model table's features scaled to 0..1.
-- uses: model_cells
SELECT station_id, measured_on, list(scaled ORDER BY feature_no) AS scaled FROM model_cells GROUP BY ALL
