-- Reference: popularity quintile bins with merged edges.
, e AS (
    SELECT list_distinct([quantile_cont(popularity, 0.2), quantile_cont(popularity, 0.4),
                          quantile_cont(popularity, 0.6), quantile_cont(popularity, 0.8)]) AS edges
    FROM tracks_model
)
SELECT track_id, popularity, CAST(len(list_filter(edges, lambda x: x < popularity)) AS INTEGER) AS bin
FROM tracks_model CROSS JOIN e
