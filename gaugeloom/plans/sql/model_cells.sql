-- One row per feature value of the model table, plain and scaled to 0..1 within its station.
-- uses: model_table
SELECT *, max(x) OVER feature - min(x) OVER feature AS span,
       if(span < 1e-9, 0, (x - min(x) OVER feature) / span) AS scaled
FROM (SELECT station_id, measured_on, label, is_test, unnest(range(1, 13)) AS feature_no, unnest(features) AS x
      FROM model_table)
WINDOW feature AS (PARTITION BY station_id, feature_no)
