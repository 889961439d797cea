-- Reference: dated tracks of watched artists.
, watched AS (
    SELECT u.*, arg_min(w.artist, w.ordinal) AS artista
    FROM tracks_unique u JOIN watchlist w ON contains(lower(u.artists), lower(w.artist))
    GROUP BY ALL
),
keys AS (
    SELECT title, min(ordinal) AS position, arg_max(year, ordinal) AS year, arg_max(month, ordinal) AS month
    FROM release_dates GROUP BY title
),
matched AS (
    SELECT t.track_id, k.year, k.month, CASE WHEN t.track_name = k.title THEN 0 ELSE 1 END AS tier, k.position
    FROM watched t JOIN keys k
      ON t.track_name = k.title
      OR (length(k.title) >= 1 AND starts_with(t.track_name, substr(k.title, 1, 30)))
      OR (length(t.track_name) >= 1 AND starts_with(k.title, substr(t.track_name, 1, 30)))
),
dated AS (
    SELECT w.*, m.year AS release_year, m.month AS release_month
    FROM watched w JOIN (SELECT * FROM matched QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY tier, position) = 1) m
      USING (track_id)
),
traj AS (
    SELECT track_id, track_name, artists, artista, CAST(release_year AS INTEGER) AS release_year,
           CAST(release_month AS INTEGER) AS release_month,
           CASE WHEN release_month BETWEEN 1 AND 12 THEN make_date(release_year, release_month, 1) END AS release_date,
           popularity, danceability, energy, valence, acousticness, speechiness, tempo, loudness
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY track_name, release_year, artista ORDER BY popularity DESC, row_id) = 1
)
SELECT * FROM traj
