-- Reference: five folds in hash order, plain and per macro-genre.
, h AS (
    SELECT track_id, macro_genre, CAST(('0x' || substr(md5('42:' || track_id), 1, 8)) AS UBIGINT)::BIGINT AS h FROM tracks_model
)
SELECT track_id, macro_genre,
       CAST((row_number() OVER (ORDER BY h, track_id) - 1) % 5 AS INTEGER) AS fold,
       CAST((row_number() OVER (PARTITION BY macro_genre ORDER BY h, track_id) - 1) % 5 AS INTEGER) AS strat_fold
FROM h
