-- Reference: 5,000 tracks with the smallest seeded md5 hash.
, h AS (
    SELECT track_id, CAST(('0x' || substr(md5('42:' || track_id), 1, 8)) AS UBIGINT)::BIGINT AS hash_key FROM tracks_model
)
SELECT CAST(row_number() OVER (ORDER BY hash_key, track_id) AS INTEGER) AS sample_rank, track_id, hash_key
FROM h QUALIFY sample_rank <= 5000
