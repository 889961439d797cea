-- Reference: seeded 80/20 split on the md5 hash of the track id.
, h AS (SELECT track_id, CAST(('0x' || substr(md5('42:' || track_id), 1, 8)) AS UBIGINT)::BIGINT AS h FROM tracks_model)
SELECT track_id, h, CASE WHEN h < 858993459.2 THEN 'test' ELSE 'train' END AS split FROM h
