-- The options of the three drop-down lists on every archive page.
WITH blocks AS (
    SELECT page_id, select_name,
           regexp_extract(html, '(?s)<select(?:\s[^>]*)?\sname="' || select_name || '"[^>]*>(.*?)</select>',
               1) AS block,
           '(?s)<option(?:\s[^>]*?)?\svalue="([^"]*)"[^>]*>\s*(.*?)\s*</option>' AS pattern
    FROM (SELECT *, unnest(['p_vodotok', 'p_postaja', 'p_od_leto']) AS select_name FROM archive_pages)
)
SELECT page_id, select_name,
       CAST(generate_subscripts(regexp_extract_all(block, pattern), 1) AS INTEGER) AS pos,
       unnest(regexp_extract_all(block, pattern, 1)) AS option_value,
       unnest(regexp_extract_all(block, pattern, 2)) AS option_text
FROM blocks
