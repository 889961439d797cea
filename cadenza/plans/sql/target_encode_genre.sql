-- Reference: smoothed genre means fitted on the training split.
, s AS (
    SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || track_id), 1, 8)) AS UBIGINT) < 858993459.2 THEN 'test' ELSE 'train' END AS split
    FROM tracks_model
),
prior AS (SELECT avg(popularity) AS p FROM s WHERE split = 'train'),
g AS (SELECT track_genre, count(*) AS n, avg(popularity) AS m FROM s WHERE split = 'train' GROUP BY track_genre),
enc AS (
    SELECT track_genre, (1 / (1 + exp(-(n - 20) / 10.0))) * m + (1 - 1 / (1 + exp(-(n - 20) / 10.0))) * p AS e
    FROM g CROSS JOIN prior
)
SELECT s.track_id, s.split, s.track_genre, coalesce(enc.e, prior.p) AS genre_encoded
FROM s LEFT JOIN enc USING (track_genre) CROSS JOIN prior
