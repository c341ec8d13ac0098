-- Per station and day with a row: the last loaded level and flow that are not null.
-- uses: readings
SELECT station_id, measured_on, arg_max(target, measurement_id) FILTER (target IS NOT NULL) AS level,
       arg_max(flow, measurement_id) FILTER (flow IS NOT NULL) AS flow, count(*) AS n_readings
FROM readings
GROUP BY station_id, measured_on
