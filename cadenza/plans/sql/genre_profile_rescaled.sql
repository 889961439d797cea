-- Reference: genre means rescaled across genres.
, prof AS (
    SELECT * FROM (SELECT macro_genre, avg(danceability) AS danceability, avg(energy) AS energy, avg(loudness) AS loudness,
                    avg(speechiness) AS speechiness, avg(acousticness) AS acousticness,
                    avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness, avg(valence) AS valence,
                    avg(tempo) AS tempo FROM tracks_model GROUP BY macro_genre)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence, tempo))
)
SELECT macro_genre, feature, value,
       (value - min(value) OVER (PARTITION BY feature)) / (max(value) OVER (PARTITION BY feature) - min(value) OVER (PARTITION BY feature) + 1e-9) AS scaled
FROM prof
