-- Reference: exact tails of loudness and duration.
SELECT 'loudness' AS measure, quantile_cont(loudness, 0.01) AS p01, quantile_cont(loudness, 0.99) AS p99,
       CAST(NULL AS BIGINT) AS over_10_min FROM tracks_unique
UNION ALL
SELECT 'duration_min', quantile_cont(duration_ms / 60000.0, 0.01), quantile_cont(duration_ms / 60000.0, 0.99),
       count(*) FILTER (WHERE duration_ms / 60000.0 > 10) FROM tracks_unique
