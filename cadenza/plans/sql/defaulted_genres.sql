-- Reference: genres that fall into the default macro-genre.
SELECT track_genre,
       CASE WHEN track_genre IN (SELECT track_genre FROM genre_map) THEN 'mapped' ELSE 'unmapped' END AS reason,
       count(*) AS rows
FROM tracks_model WHERE macro_genre = 'other' GROUP BY track_genre
