-- Reference: popularity distribution of train and test.
, s AS (
    SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || track_id), 1, 8)) AS UBIGINT) < 858993459.2 THEN 'test' ELSE 'train' END AS split
    FROM tracks_model
),
st AS (SELECT split, count(*) AS n, avg(popularity) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(popularity) END AS sd FROM s GROUP BY split),
b AS (SELECT split, CAST(least(floor(popularity / 10) + 1, 10) AS INTEGER) AS bin, count(*) AS c FROM s GROUP BY ALL)
SELECT st.split, CAST(g.bin AS INTEGER) AS bin, coalesce(b.c, 0) AS count, st.n, st.mean, st.sd
FROM st CROSS JOIN range(1, 11) g(bin) LEFT JOIN b ON b.split = st.split AND b.bin = g.bin
