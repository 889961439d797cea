-- Reference: sorted label codes.
SELECT 'track_genre' AS level, track_genre AS label, CAST(row_number() OVER (ORDER BY track_genre) - 1 AS INTEGER) AS code,
       count(*) AS rows FROM tracks_model GROUP BY track_genre
UNION ALL
SELECT 'macro_genre', macro_genre, CAST(row_number() OVER (ORDER BY macro_genre) - 1 AS INTEGER), count(*)
FROM tracks_model GROUP BY macro_genre
