-- Reference: popularity by each grouping column in turn.
, long AS (
    SELECT 'explicit' AS grouping, CAST(explicit AS VARCHAR) AS value, popularity FROM tracks_model
    UNION ALL SELECT 'mode', CAST(mode AS VARCHAR), popularity FROM tracks_model
    UNION ALL SELECT 'key', CAST(key AS VARCHAR), popularity FROM tracks_model
    UNION ALL SELECT 'time_signature', CAST(time_signature AS VARCHAR), popularity FROM tracks_model
    UNION ALL SELECT 'macro_genre', macro_genre, popularity FROM tracks_model
)
SELECT grouping, value, count(*) AS n, avg(popularity) AS mean, median(popularity) AS median,
       CASE WHEN count(*) >= 2 THEN stddev_samp(popularity) END AS sd
FROM long GROUP BY grouping, value
