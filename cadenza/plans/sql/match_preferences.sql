-- Reference: ten most similar tracks to each stated preference.
, req AS (
    SELECT request_id, genre_filter,
           (coalesce(danceability, 0.5) - m1) / s1 AS p1, (coalesce(energy, 0.5) - m2) / s2 AS p2,
           (coalesce(loudness, -8) - m3) / s3 AS p3, (coalesce(speechiness, 0.1) - m4) / s4 AS p4,
           (coalesce(acousticness, 0.3) - m5) / s5 AS p5, (coalesce(instrumentalness, 0.05) - m6) / s6 AS p6,
           (coalesce(liveness, 0.15) - m7) / s7 AS p7, (coalesce(valence, 0.5) - m8) / s8 AS p8,
           (coalesce(tempo, 120) - m9) / s9 AS p9
    FROM taste_requests CROSS JOIN scaling
),
scored AS (
    SELECT r.request_id, f.track_id, f.macro_genre,
           CASE WHEN sqrt(p1*p1+p2*p2+p3*p3+p4*p4+p5*p5+p6*p6+p7*p7+p8*p8+p9*p9)
                   * sqrt(z1*z1+z2*z2+z3*z3+z4*z4+z5*z5+z6*z6+z7*z7+z8*z8+z9*z9) = 0 THEN 0.0
                ELSE (p1*z1+p2*z2+p3*z3+p4*z4+p5*z5+p6*z6+p7*z7+p8*z8+p9*z9)
                   / (sqrt(p1*p1+p2*p2+p3*p3+p4*p4+p5*p5+p6*p6+p7*p7+p8*p8+p9*p9)
                   * sqrt(z1*z1+z2*z2+z3*z3+z4*z4+z5*z5+z6*z6+z7*z7+z8*z8+z9*z9)) END AS similarity
    FROM req r JOIN feature_index f
      ON f.macro_genre = r.genre_filter
      OR r.genre_filter IS NULL OR r.genre_filter NOT IN (SELECT macro_genre FROM feature_index)
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, track_id) AS INTEGER) AS rank,
       track_id, macro_genre, similarity
FROM scored QUALIFY rank <= 10
