-- Requested and still unfetched days per site and year.
-- uses: requested_days
SELECT site, CAST(year(forecast_date) AS INTEGER) AS year_no, count(*) AS n_requested,
       min(forecast_date) AS first_day, max(forecast_date) AS last_day, count(*) FILTER (fetched IS NULL) AS n_open
FROM requested_days
LEFT JOIN (SELECT DISTINCT site, forecast_date, true AS fetched FROM forecast_pages) USING (site, forecast_date)
GROUP BY ALL
