-- The role of every day in each expanding fold after the fifth split.
-- uses: level_changes
WITH sized AS (SELECT *, CAST(round(n / 365) AS BIGINT) AS k, n // (k + 1) AS t FROM level_changes),
splits AS (SELECT *, n - (k - i + 1) * t AS start FROM (SELECT *, unnest(range(6, k + 1)) AS i FROM sized))
SELECT station_id, CAST(i - 5 AS INTEGER) AS fold, measured_on,
       CASE WHEN day_no < start - t THEN 'train' WHEN day_no < start THEN 'validate' ELSE 'test' END AS fold_role
FROM splits
WHERE day_no < start + t
