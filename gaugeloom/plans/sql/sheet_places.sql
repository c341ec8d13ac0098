-- The position in each station's first sheet row, where that row has one.
SELECT station_code, concat(gauge_name, ' (', watercourse, ')') AS location_name, lat, lon AS lng
FROM station_sheet
QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY station_code) AND CAST(lat + lon AS VARCHAR) NOT LIKE '%nan'
