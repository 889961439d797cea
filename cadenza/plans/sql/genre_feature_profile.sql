-- Reference: feature means per macro-genre.
SELECT macro_genre, count(*) AS tracks, avg(popularity) AS popularity, avg(danceability) AS danceability,
       avg(energy) AS energy, avg(loudness) AS loudness, avg(speechiness) AS speechiness,
       avg(acousticness) AS acousticness, avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness,
       avg(valence) AS valence, avg(tempo) AS tempo
FROM tracks_model GROUP BY macro_genre
