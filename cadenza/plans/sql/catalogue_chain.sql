-- The catalogue cleaning chain as plain SQL common table expressions, used as
-- the reference that the Spark queries are tested against.
-- tracks_long: named rows with tempo 0 replaced by the genre median of positive tempos
WITH named AS (
    SELECT * FROM tracks_raw
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
genre_tempo AS (
    SELECT track_genre, median(tempo) FILTER (WHERE tempo > 0) AS med FROM named GROUP BY track_genre
),
all_tempo AS (
    SELECT median(tempo) FILTER (WHERE tempo > 0) AS med FROM named
),
tracks_long AS (
    SELECT n.row_id, n.track_id, n.artists, n.album_name, n.track_name, n.popularity, n.duration_ms,
           n.explicit, n.danceability, n.energy, n.loudness, n.speechiness, n.acousticness,
           n.instrumentalness, n.liveness, n.valence,
           CASE WHEN n.tempo = 0 THEN coalesce(g.med, a.med) ELSE n.tempo END AS tempo,
           n.key, n.mode, n.time_signature, n.track_genre
    FROM named n LEFT JOIN genre_tempo g ON n.track_genre = g.track_genre CROSS JOIN all_tempo a
),
tracks_unique AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY row_id) AS rn FROM tracks_long
    ) WHERE rn = 1
),
genre_dim AS (
    SELECT track_genre, arg_max(macro_genre, ordinal) AS macro_genre FROM genre_map GROUP BY track_genre
),
plausible AS (
    SELECT * FROM tracks_unique
    WHERE duration_ms / 60000.0 BETWEEN 0.5 AND 15 AND loudness >= -40
),
tempo_bounds AS (SELECT min(tempo) AS lo, max(tempo) AS hi FROM plausible),
tracks_model AS (
    SELECT p.*,
           p.duration_ms / 60000.0 AS duration_min,
           ln(1 + p.instrumentalness) AS log_instrumentalness,
           ln(1 + p.speechiness) AS log_speechiness,
           ln(1 + p.acousticness) AS log_acousticness,
           CAST(p.popularity >= 50 AS INTEGER) AS is_popular,
           p.energy / (p.acousticness + 0.01) AS electronic_ratio,
           coalesce(g.macro_genre, 'other') AS macro_genre,
           CASE WHEN b.hi = b.lo THEN 0.0 ELSE (p.tempo - b.lo) / (b.hi - b.lo) END AS tempo_norm
    FROM plausible p LEFT JOIN genre_dim g ON p.track_genre = g.track_genre CROSS JOIN tempo_bounds b
),
originals AS (
    SELECT * FROM tracks_model
    WHERE NOT coalesce(
        regexp_matches(track_name, '(?i)[(\[\-–—]\s*(?:remix|remaster|live|acoustic|edit|radio\s*edit|extended|instrumental|karaoke|cover|mix|original\s+mix|vip|club|demo|re-?record|stripped|unplugged|reprise|medley|mashup|interlude|bonus\s+track|anniversary\s+edition|deluxe\s+edition|deluxe\s+version|reissue|piano\s+version|\d{4}\s+remaster)')
        OR regexp_matches(track_name, '(?i)\bkaraoke\b|\btribute\b|\bsound.?alike\b|\bcover\s+version\b|\bmade\s+famous\s+by\b|\boriginally\s+(?:performed|recorded)\s+by\b'),
        false)
),
best_pair AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY track_name, artists ORDER BY popularity DESC, row_id) AS rn
        FROM originals
    ) WHERE rn = 1
),
tracks_final AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY track_name ORDER BY popularity DESC, row_id) AS rn
        FROM best_pair
    ) WHERE rn <= 5
),
rec_base AS (
    SELECT * FROM tracks_final
    WHERE danceability IS NOT NULL AND energy IS NOT NULL AND loudness IS NOT NULL
      AND speechiness IS NOT NULL AND acousticness IS NOT NULL AND instrumentalness IS NOT NULL
      AND liveness IS NOT NULL AND valence IS NOT NULL AND tempo IS NOT NULL
      AND artists IS NOT NULL AND track_name IS NOT NULL
),
scaling AS (
    SELECT avg(danceability) AS m1, coalesce(nullif(stddev_pop(danceability), 0), 1) AS s1,
           avg(energy) AS m2, coalesce(nullif(stddev_pop(energy), 0), 1) AS s2,
           avg(loudness) AS m3, coalesce(nullif(stddev_pop(loudness), 0), 1) AS s3,
           avg(speechiness) AS m4, coalesce(nullif(stddev_pop(speechiness), 0), 1) AS s4,
           avg(acousticness) AS m5, coalesce(nullif(stddev_pop(acousticness), 0), 1) AS s5,
           avg(instrumentalness) AS m6, coalesce(nullif(stddev_pop(instrumentalness), 0), 1) AS s6,
           avg(liveness) AS m7, coalesce(nullif(stddev_pop(liveness), 0), 1) AS s7,
           avg(valence) AS m8, coalesce(nullif(stddev_pop(valence), 0), 1) AS s8,
           avg(tempo) AS m9, coalesce(nullif(stddev_pop(tempo), 0), 1) AS s9
    FROM rec_base
),
feature_index AS (
    SELECT r.*,
           (danceability - m1) / s1 AS z1, (energy - m2) / s2 AS z2, (loudness - m3) / s3 AS z3,
           (speechiness - m4) / s4 AS z4, (acousticness - m5) / s5 AS z5,
           (instrumentalness - m6) / s6 AS z6, (liveness - m7) / s7 AS z7,
           (valence - m8) / s8 AS z8, (tempo - m9) / s9 AS z9
    FROM rec_base r CROSS JOIN scaling
)
