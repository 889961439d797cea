-- Reference: 60/20/20 split inside each macro-genre in hash order.
, h AS (
    SELECT track_id, macro_genre, CAST(('0x' || substr(md5('42:' || track_id), 1, 8)) AS UBIGINT)::BIGINT AS h FROM tracks_model
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY macro_genre ORDER BY h, track_id) AS num,
           floor(0.2 * count(*) OVER (PARTITION BY macro_genre) + 0.5) AS c
    FROM h
)
SELECT track_id, macro_genre, CASE WHEN num <= c THEN 'test' WHEN num <= 2 * c THEN 'validation' ELSE 'train' END AS split FROM r
