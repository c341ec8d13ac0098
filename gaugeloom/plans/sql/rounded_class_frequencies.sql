-- How often each rounded river level and rounded change occurs.
-- uses: level_series
WITH classes AS (
    SELECT station_id, unnest(['absolute', 'relative']) AS value_kind,
           CAST(unnest([round_even(level / 10, 0) * 10, round_even(level_diff / 5, 0) * 5]) AS BIGINT) AS class_value
    FROM level_series
    WHERE archive = 'surface'
)
SELECT *, n_days / sum(n_days) OVER (PARTITION BY station_id, value_kind) AS day_share
FROM (SELECT *, count(*) AS n_days FROM classes WHERE class_value IS NOT NULL GROUP BY ALL)
