-- The octile class of every level change within its station.
-- uses: level_changes
WITH bins AS (
    SELECT station_id, list_sort(list_distinct(list_transform(
        quantile_cont(v, [0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1]), lambda q: round(q, 9) + 0))) AS edges
    FROM level_changes
    GROUP BY station_id
), labelled AS (
    SELECT *, CAST(len(list_filter(edges[2:-2], lambda edge: edge <= v)) AS INTEGER) AS label
    FROM level_changes JOIN bins USING (station_id)
)
SELECT station_id, measured_on, label, edges[label + 1] AS lower_edge,
       coalesce(edges[label + 2], edges[1]) AS upper_edge,
       (lower_edge + upper_edge) / 2 AS midpoint
FROM labelled
