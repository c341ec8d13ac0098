-- Every station's days over the whole years that it has data in.
-- uses: station_days
WITH calendar AS (
    SELECT station_id, CAST(unnest(generate_series(make_date(min(year(measured_on)), 1, 1),
        make_date(max(year(measured_on)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS measured_on
    FROM station_days
    GROUP BY station_id
)
SELECT station_id, measured_on, archive, level, flow, coalesce(n_readings, 0) AS n_readings
FROM calendar JOIN stations USING (station_id) LEFT JOIN station_days USING (station_id, measured_on)
