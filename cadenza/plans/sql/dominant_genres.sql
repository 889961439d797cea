-- Reference: macro-genres per user by recency-weighted count.
, hist AS (
    SELECT user_name, unnest(history) AS track_id, generate_subscripts(history, 1) AS pos FROM user_profiles
),
recent AS (
    SELECT h.user_name, h.track_id, f.macro_genre,
           row_number() OVER (PARTITION BY h.user_name ORDER BY h.pos) AS position
    FROM hist h JOIN feature_index f ON h.track_id = f.track_id
    WHERE h.pos <= 5
),
weighted AS (
    SELECT r.*, CASE WHEN position = 1 THEN 1.5 ELSE 1.0 END AS weight FROM recent r
),
taste AS (
    SELECT w.user_name,
           (sum(weight * danceability) / sum(weight) - m1) / s1 AS p1,
           (sum(weight * energy) / sum(weight) - m2) / s2 AS p2,
           (sum(weight * loudness) / sum(weight) - m3) / s3 AS p3,
           (sum(weight * speechiness) / sum(weight) - m4) / s4 AS p4,
           (sum(weight * acousticness) / sum(weight) - m5) / s5 AS p5,
           (sum(weight * instrumentalness) / sum(weight) - m6) / s6 AS p6,
           (sum(weight * liveness) / sum(weight) - m7) / s7 AS p7,
           (sum(weight * valence) / sum(weight) - m8) / s8 AS p8,
           (sum(weight * tempo) / sum(weight) - m9) / s9 AS p9
    FROM weighted w JOIN feature_index f ON w.track_id = f.track_id CROSS JOIN scaling
    GROUP BY w.user_name, m1, s1, m2, s2, m3, s3, m4, s4, m5, s5, m6, s6, m7, s7, m8, s8, m9, s9
),
genres AS (
    SELECT user_name, macro_genre,
           row_number() OVER (PARTITION BY user_name ORDER BY sum(weight) DESC, min(position)) AS grank
    FROM weighted GROUP BY user_name, macro_genre
),
slots AS (
    SELECT user_name, macro_genre, CASE WHEN grank = 1 THEN 'main' ELSE 'secondary' END AS slot,
           CASE WHEN grank = 1 THEN 10 ELSE 3 END AS k
    FROM genres WHERE grank <= 2
),
scored AS (
    SELECT s.user_name, s.slot, s.macro_genre, s.k, f.track_id,
           CASE WHEN sqrt(p1*p1+p2*p2+p3*p3+p4*p4+p5*p5+p6*p6+p7*p7+p8*p8+p9*p9)
                     * sqrt(z1*z1+z2*z2+z3*z3+z4*z4+z5*z5+z6*z6+z7*z7+z8*z8+z9*z9) = 0 THEN 0.0
                ELSE (p1*z1+p2*z2+p3*z3+p4*z4+p5*z5+p6*z6+p7*z7+p8*z8+p9*z9)
                     / (sqrt(p1*p1+p2*p2+p3*p3+p4*p4+p5*p5+p6*p6+p7*p7+p8*p8+p9*p9)
                        * sqrt(z1*z1+z2*z2+z3*z3+z4*z4+z5*z5+z6*z6+z7*z7+z8*z8+z9*z9)) END AS similarity
    FROM slots s JOIN taste t ON s.user_name = t.user_name
    JOIN feature_index f ON f.macro_genre = s.macro_genre
    WHERE f.track_id NOT IN (SELECT track_id FROM hist h WHERE h.user_name = s.user_name)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_name, slot ORDER BY round(similarity, 9) DESC, track_id) AS rank
    FROM scored
)
SELECT user_name, CAST(row_number() OVER (PARTITION BY user_name ORDER BY sum(weight) DESC, min(position)) AS INTEGER) AS rank,
       macro_genre, sum(weight) AS weight
FROM weighted GROUP BY user_name, macro_genre
