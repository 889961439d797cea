-- Reference: tracks joined to the nationality list on the trimmed primary artist.
, enriched AS (
    SELECT u.track_id, u.track_name, u.artists,
           regexp_replace(split_part(u.artists, ';', 1), '^\s+|\s+$', '', 'g') AS primary_artist,
           u.popularity, u.track_genre, u.danceability, u.energy, u.loudness, u.speechiness, u.acousticness,
           u.instrumentalness, u.liveness, u.valence, u.tempo
    FROM tracks_unique u
)
SELECT e.*, r.pais, r.region, coalesce(r.region_label, r.region) AS region_label
FROM enriched e JOIN artist_regions r ON e.primary_artist = r.artist
