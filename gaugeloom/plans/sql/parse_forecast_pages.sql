-- The fields of every forecast page, all null unless the whole page is sound.
WITH pages AS (
    SELECT page_id, forecast_date, regexp_extract(html,
        '(?s)<img src="/images/sunrise\.png" width="28" height="30" />\s*<span class="time">(.*?)</span>'
        || '.*?<img src="/images/sunset\.png" width="28" height="30" />\s*<span class="time">(.*?)</span>'
        || '.*?<div class="precipAccum swap">\s*<span class="label swip">(.*?)</span>'
        || '.*?<span class="num swip">\s*(.*?)\s*</span>\s*<span class="unit swap">\s*(.*?)\s*</span>.*?</div>'
        || '.*?<script>(.*?)</script>', ['sunrise', 'sunset', 'label', 'amount', 'unit', 'script']) AS page
    FROM forecast_pages
), scripts AS (
    SELECT *,
           regexp_extract(page.script,
               '(?s)var hours = (.*?),\s*startHour.*?forecastTime = (\d+).*?tz_offset = (-?\d+)',
               ['hours', 'stamp', 'shift']) AS script,
           list_transform([page.sunrise, page.sunset],
               lambda text: regexp_extract(text, '^\s*(\d\d?):(\d\d?)(am|pm)\s*$', ['h', 'm', 'half'])) AS clocks
    FROM pages
), fields AS (
    SELECT page_id,
           try_cast(script.stamp AS BIGINT) AS forecast_time,
           list_transform(clocks, lambda c: CAST(epoch(forecast_date) AS BIGINT)
               - try_cast(script.shift AS BIGINT) * 3600
               + try_cast(c.h AS BIGINT) * 3600 + try_cast(c.m AS BIGINT) * 60 + if(c.half = 'pm', 43200, 0)) AS times,
           lower(page.label) AS precipitation_type,
           trim(page.amount || ' ' || page.unit) AS precipitation,
           -- DuckDB forgives trailing commas, which JSON does not allow.
           if(regexp_matches(script.hours, ',\s*[\]}]'), NULL, try_cast(script.hours AS JSON)) AS hourly
    FROM scripts
)
SELECT p.page_id, f.page_id IS NOT NULL AS parsed, forecast_time, times[1] AS sunrise_time, times[2] AS sunset_time,
       precipitation_type, precipitation, CAST(json_array_length(hourly) AS INTEGER) AS n_hours
FROM forecast_pages AS p
LEFT JOIN (SELECT * FROM fields WHERE list_count(times) = 2 AND json_type(hourly) = 'ARRAY') AS f USING (page_id)
