-- Reference: nearest macro-genre centroid of every track.
, cents AS (
    SELECT macro_genre AS label, avg(z1) AS c1, avg(z2) AS c2, avg(z3) AS c3, avg(z4) AS c4, avg(z5) AS c5,
           avg(z6) AS c6, avg(z7) AS c7, avg(z8) AS c8, avg(z9) AS c9
    FROM feature_index GROUP BY macro_genre
),
d AS (
    SELECT f.track_id, f.macro_genre, c.label,
           sqrt((z1-c1)^2+(z2-c2)^2+(z3-c3)^2+(z4-c4)^2+(z5-c5)^2+(z6-c6)^2+(z7-c7)^2+(z8-c8)^2+(z9-c9)^2) AS distance
    FROM feature_index f CROSS JOIN cents c
)
SELECT track_id, macro_genre, label AS nearest_genre, distance
FROM d QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY distance, label) = 1
