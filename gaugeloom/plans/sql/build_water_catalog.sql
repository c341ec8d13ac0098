-- The stations that each crawl reaches from its index page, with their first and last listed year.
-- uses: extract_select_options
WITH options AS (
    SELECT * FROM extract_select_options
    JOIN (SELECT crawl_id, archive, body_name, station_code, max(page_id) AS page_id FROM archive_pages GROUP BY ALL)
        USING (page_id)
), bodies AS (
    SELECT crawl_id, archive, option_value AS body_name,
           printf('%05d', row_number() OVER (PARTITION BY crawl_id, archive ORDER BY min(pos))) AS body_dir
    FROM options AS o
    WHERE select_name = 'p_vodotok' AND o.body_name IS NULL AND station_code IS NULL
    GROUP BY crawl_id, archive, option_value
), listed AS (
    SELECT crawl_id, archive, body_name, option_value AS station_code, arg_max(option_text, pos) AS station_name
    FROM options AS o
    WHERE select_name = 'p_postaja' AND o.station_code IS NULL
    GROUP BY crawl_id, archive, body_name, option_value
), years AS (
    SELECT crawl_id, archive, body_name, station_code,
           arg_min(option_value, pos) AS min_year, arg_max(option_value, pos) AS max_year
    FROM options
    WHERE select_name = 'p_od_leto'
    GROUP BY ALL
)
SELECT crawl_id, archive, body_name, body_dir, station_code, station_name, min_year, max_year
FROM bodies
JOIN listed USING (crawl_id, archive, body_name)
JOIN years USING (crawl_id, archive, body_name, station_code)
