-- Reference: ten nearest tracks in the seed's macro-genre, or the global list for small genres.
, sizes AS (SELECT macro_genre, count(*) AS size FROM feature_index GROUP BY macro_genre),
pairs AS (
    SELECT a.track_id AS seed_id, b.track_id, (s.size - 1 >= 10) AS big, a.macro_genre = b.macro_genre AS same,
           CASE WHEN sqrt(a.z1*a.z1+a.z2*a.z2+a.z3*a.z3+a.z4*a.z4+a.z5*a.z5+a.z6*a.z6+a.z7*a.z7+a.z8*a.z8+a.z9*a.z9)
                   * sqrt(b.z1*b.z1+b.z2*b.z2+b.z3*b.z3+b.z4*b.z4+b.z5*b.z5+b.z6*b.z6+b.z7*b.z7+b.z8*b.z8+b.z9*b.z9) = 0 THEN 0.0
                ELSE (a.z1*b.z1+a.z2*b.z2+a.z3*b.z3+a.z4*b.z4+a.z5*b.z5+a.z6*b.z6+a.z7*b.z7+a.z8*b.z8+a.z9*b.z9)
                   / (sqrt(a.z1*a.z1+a.z2*a.z2+a.z3*a.z3+a.z4*a.z4+a.z5*a.z5+a.z6*a.z6+a.z7*a.z7+a.z8*a.z8+a.z9*a.z9)
                   * sqrt(b.z1*b.z1+b.z2*b.z2+b.z3*b.z3+b.z4*b.z4+b.z5*b.z5+b.z6*b.z6+b.z7*b.z7+b.z8*b.z8+b.z9*b.z9)) END AS similarity
    FROM feature_index a JOIN sizes s ON a.macro_genre = s.macro_genre
    JOIN feature_index b ON a.track_id <> b.track_id
),
pool AS (SELECT * FROM pairs WHERE (big AND same) OR NOT big)
SELECT seed_id, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity, 9) DESC, track_id) AS INTEGER) AS rank,
       track_id, similarity, CASE WHEN big THEN 'genre' ELSE 'global' END AS pool
FROM pool QUALIFY rank <= 10
