-- A yearly summary per water body.
-- uses: readings
SELECT body_id, CAST(year(measured_on) AS INTEGER) AS year_no, body_name, count(*) AS n_rows,
       count(DISTINCT station_id) AS n_stations, min(target) AS target_min, max(target) AS target_max,
       avg(flow) AS flow_avg
FROM readings JOIN stations USING (station_id) JOIN water_bodies USING (body_id)
GROUP BY ALL
