-- Reference: literal substring search over titles and artists.
, req AS (
    SELECT request_id, regexp_replace(lower(query_text), '^\s+|\s+$', '', 'g') AS q
    FROM search_requests WHERE query_text IS NOT NULL
),
hits AS (
    SELECT r.request_id, f.* FROM req r JOIN feature_index f
      ON contains(lower(f.track_name), r.q) OR contains(lower(f.artists), r.q)
),
firsts AS (
    SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY request_id, track_name, artists ORDER BY row_id) = 1
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY popularity DESC, row_id) AS INTEGER) AS rank,
       track_id, track_name, artists, macro_genre, popularity
FROM firsts QUALIFY rank <= 10
