-- Reference: tiered resolution of (artist, title) requests.
, tiers AS (
    SELECT request_id, 1 AS tier,
           regexp_replace(lower(CASE WHEN title_query IS NOT NULL THEN title_query || ' ' || artist_query ELSE artist_query END),
                          '^\s+|\s+$', '', 'g') AS q
    FROM search_requests WHERE artist_query IS NOT NULL
    UNION ALL
    SELECT request_id, 2, regexp_replace(lower(artist_query), '^\s+|\s+$', '', 'g')
    FROM search_requests WHERE artist_query IS NOT NULL AND title_query IS NOT NULL
),
hits AS (
    SELECT t.request_id, t.tier, f.track_id, f.track_name, f.artists, f.popularity, f.row_id
    FROM tiers t JOIN feature_index f ON contains(lower(f.track_name), t.q) OR contains(lower(f.artists), t.q)
)
SELECT request_id, CAST(tier AS INTEGER) AS tier, track_id, track_name, artists, popularity
FROM hits QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tier, popularity DESC, row_id) = 1
