-- Reference: feature means of zero and non-zero popularity tracks.
, long AS (
    UNPIVOT (SELECT popularity, danceability, energy, loudness, speechiness, acousticness, instrumentalness,
                    liveness, valence, tempo, duration_min FROM tracks_model)
    ON COLUMNS(* EXCLUDE (popularity)) INTO NAME feature VALUE value
)
SELECT feature, avg(value) FILTER (WHERE popularity = 0) AS mean_zero, avg(value) FILTER (WHERE popularity > 0) AS mean_nonzero,
       avg(value) FILTER (WHERE popularity = 0) - avg(value) FILTER (WHERE popularity > 0) AS difference
FROM long GROUP BY feature
