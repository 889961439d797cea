-- Reference: summary statistics of each numeric measure of the modelling table.
, long AS (
    UNPIVOT (SELECT CAST(popularity AS DOUBLE) AS popularity, duration_min, danceability, energy, loudness,
                    speechiness, acousticness, instrumentalness, liveness, valence, tempo FROM tracks_model)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
m AS (
    SELECT column_name, count(value) AS n, min(value) AS mn, max(value) AS mx, avg(value) AS mean,
           median(value) AS median, var_pop(value) AS m2,
           avg(value * value * value) - 3 * avg(value) * avg(value * value) + 2 * avg(value) ^ 3 AS m3
    FROM long GROUP BY column_name
)
SELECT column_name, n, mn AS min, mx AS max, mean, median,
       CASE WHEN n >= 3 AND m2 > 0 THEN (m3 / m2 ^ 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skewness
FROM m
