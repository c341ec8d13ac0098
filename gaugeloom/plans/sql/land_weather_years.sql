-- Saved, failed and absent days per year of the sites that have no weather file yet.
-- uses: requested_days, parse_forecast_pages
WITH counts AS (
    SELECT site, CAST(year(forecast_date) AS INTEGER) AS year_no, count(*) FILTER (parsed) AS n_saved,
           count(*) FILTER (NOT parsed) AS n_failed, count(*) FILTER (parsed IS NULL) AS n_absent,
           CAST(coalesce(sum(n_hours), 0) AS BIGINT) AS n_hours
    FROM requested_days
    LEFT JOIN (SELECT site, forecast_date, max(page_id) AS page_id FROM forecast_pages GROUP BY ALL)
        USING (site, forecast_date)
    LEFT JOIN parse_forecast_pages USING (page_id)
    WHERE site NOT IN (SELECT split_part(file_path, '/', 3) FROM landed_files WHERE kind = 'weather_year')
    GROUP BY ALL
)
SELECT *, if(n_saved > 0, 'weather/raw/' || site || '/' || year_no || '.json', NULL) AS file_path FROM counts
