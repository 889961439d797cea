-- Reference: min-max scaled feature means per region.
, enriched AS (
    SELECT u.track_id, u.track_name, u.artists,
           regexp_replace(split_part(u.artists, ';', 1), '^\s+|\s+$', '', 'g') AS primary_artist,
           u.popularity, u.track_genre, u.danceability, u.energy, u.loudness, u.speechiness, u.acousticness,
           u.instrumentalness, u.liveness, u.valence, u.tempo
    FROM tracks_unique u
),
nat AS (
    SELECT e.*, r.pais, r.region, coalesce(r.region_label, r.region) AS region_label
FROM enriched e JOIN artist_regions r ON e.primary_artist = r.artist
)
, b AS (
    SELECT min(danceability) l1, max(danceability) h1, min(energy) l2, max(energy) h2, min(loudness) l3, max(loudness) h3,
           min(speechiness) l4, max(speechiness) h4, min(acousticness) l5, max(acousticness) h5,
           min(instrumentalness) l6, max(instrumentalness) h6, min(liveness) l7, max(liveness) h7,
           min(valence) l8, max(valence) h8, min(tempo) l9, max(tempo) h9 FROM nat
),
sc AS (
    SELECT region_label,
      CASE WHEN h1 = l1 THEN (CASE WHEN danceability IS NOT NULL THEN 0.0 END) ELSE (danceability - l1) / (h1 - l1) END AS danceability,
      CASE WHEN h2 = l2 THEN (CASE WHEN energy IS NOT NULL THEN 0.0 END) ELSE (energy - l2) / (h2 - l2) END AS energy,
      CASE WHEN h3 = l3 THEN (CASE WHEN loudness IS NOT NULL THEN 0.0 END) ELSE (loudness - l3) / (h3 - l3) END AS loudness,
      CASE WHEN h4 = l4 THEN (CASE WHEN speechiness IS NOT NULL THEN 0.0 END) ELSE (speechiness - l4) / (h4 - l4) END AS speechiness,
      CASE WHEN h5 = l5 THEN (CASE WHEN acousticness IS NOT NULL THEN 0.0 END) ELSE (acousticness - l5) / (h5 - l5) END AS acousticness,
      CASE WHEN h6 = l6 THEN (CASE WHEN instrumentalness IS NOT NULL THEN 0.0 END) ELSE (instrumentalness - l6) / (h6 - l6) END AS instrumentalness,
      CASE WHEN h7 = l7 THEN (CASE WHEN liveness IS NOT NULL THEN 0.0 END) ELSE (liveness - l7) / (h7 - l7) END AS liveness,
      CASE WHEN h8 = l8 THEN (CASE WHEN valence IS NOT NULL THEN 0.0 END) ELSE (valence - l8) / (h8 - l8) END AS valence,
      CASE WHEN h9 = l9 THEN (CASE WHEN tempo IS NOT NULL THEN 0.0 END) ELSE (tempo - l9) / (h9 - l9) END AS tempo
    FROM nat CROSS JOIN b
),
lg AS (SELECT * FROM sc UNPIVOT INCLUDE NULLS (v FOR feature IN (danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence, tempo)))
SELECT region_label, feature, avg(v) AS mean_scaled FROM lg GROUP BY region_label, feature
