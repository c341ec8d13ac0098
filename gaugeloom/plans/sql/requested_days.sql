-- Every day that an accepted forecast entry asks for.
WITH specs AS (
    SELECT entry_id, site, unnest(if(len(date_specs) > 0, date_specs, ['2019-01-10'])) AS spec
    FROM weather_sites
    WHERE provider = 'forecast'
), ranges AS (
    SELECT site, try_cast(left(spec, 10) AS DATE) AS first_day, try_cast(right(spec, 10) AS DATE) AS last_day
    FROM specs
    QUALIFY bool_and(coalesce(regexp_full_match(spec, '\d{4}-\d\d-\d\d(:\d{4}-\d\d-\d\d)?') AND first_day <= last_day,
        false))
        OVER (PARTITION BY entry_id)
)
SELECT DISTINCT site, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS forecast_date
FROM ranges
