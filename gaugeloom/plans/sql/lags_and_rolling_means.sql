-- Lags and rolling means that are null wherever a day is missing.
-- uses: recent_days
SELECT station_id, measured_on,
       list_transform(steps, lambda s: changes[s + 1]) AS change_lags,
       list_transform(steps[2:], lambda a: if(list_count(rain[:a]) = a, list_avg(rain[:a]), NULL)) AS rain_means,
       list_transform(steps[2:], lambda a: if(list_count(changes[4:a + 3]) = a, list_avg(changes[4:a + 3]), NULL))
           AS lagged_change_means
FROM (SELECT *, [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 15, 20] AS steps FROM recent_days)
