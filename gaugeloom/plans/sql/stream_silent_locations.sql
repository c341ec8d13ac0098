-- The silences of more than six hours between a location's send times, or between its last one and the feed's.
WITH signs AS (
    SELECT DISTINCT location_id, sent_at FROM weather_hours
), silences AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY location_id ORDER BY sent_at) AS resumed_at FROM signs
)
SELECT location_id, CAST(floor(epoch(sent_at)) AS BIGINT) AS silent_epoch, silent_epoch + 6 * 3600 AS alarm_epoch,
       CAST(floor(epoch(resumed_at)) AS BIGINT) AS resumed_epoch
FROM silences
WHERE coalesce(resumed_at, (SELECT max(sent_at) FROM signs)) > sent_at + INTERVAL 6 HOURS
