-- Reference: share of zero-popularity tracks per macro-genre.
SELECT macro_genre, count(*) AS tracks, count(*) FILTER (WHERE popularity = 0) AS zeros,
       count(*) FILTER (WHERE popularity = 0) / count(*) AS share
FROM tracks_model GROUP BY macro_genre HAVING count(*) FILTER (WHERE popularity = 0) > 0
