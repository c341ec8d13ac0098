-- Readings and covered days per station in the study period.
-- uses: readings
SELECT archive, station_id, count(*) AS n_rows, count(DISTINCT measured_on) AS n_days,
       n_rows / 2922 AS availability, n_days / 2922 AS day_share
FROM readings
WHERE target IS NOT NULL AND measured_on BETWEEN DATE '2010-01-01' AND DATE '2017-12-31'
GROUP BY archive, station_id
