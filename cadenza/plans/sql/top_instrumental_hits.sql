-- Reference: the ten most popular highly instrumental tracks.
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, row_id) AS INTEGER) AS rank, track_id, track_name, artists,
       popularity, instrumentalness, macro_genre
FROM tracks_model WHERE instrumentalness > 0.9 AND popularity > 60
QUALIFY rank <= 10
