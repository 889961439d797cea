-- Reference: frequency of fine genres and macro-genres.
SELECT 'track_genre' AS level, track_genre AS value, count(*) AS count,
       count(*) / (SELECT count(*) FROM tracks_model) AS share, count(*) < 100 AS rare
FROM tracks_model GROUP BY track_genre
UNION ALL
SELECT 'macro_genre', macro_genre, count(*), count(*) / (SELECT count(*) FROM tracks_model), count(*) < 100
FROM tracks_model GROUP BY macro_genre
