-- Reference: rows of the twenty genres with the highest median popularity.
, med AS (
    SELECT track_genre, median(popularity) AS genre_median,
           row_number() OVER (ORDER BY median(popularity) DESC, track_genre) AS genre_rank
    FROM tracks_unique GROUP BY track_genre
)
SELECT u.track_id, u.track_genre, u.popularity, m.genre_median, CAST(m.genre_rank AS INTEGER) AS genre_rank
FROM tracks_unique u JOIN med m USING (track_genre) WHERE m.genre_rank <= 20
