-- standalone reference: the fifty most heard tracks of each week and their rank the week before.
WITH once AS (
    SELECT * FROM listens QUALIFY row_number() OVER (PARTITION BY listen_id ORDER BY received_at) = 1
),
marked AS (
    SELECT v.*, coalesce(lag(v.track_id) OVER (PARTITION BY v.user_name ORDER BY v.seq, v.listen_id), p.history[1]) AS prev
    FROM once v LEFT JOIN user_profiles p ON v.user_name = p.user_name
    WHERE v.track_id IS NOT NULL
),
totals AS (
    SELECT CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week, track_id, count(*) AS plays, count(DISTINCT user_name) AS listeners
    FROM marked WHERE (prev IS NULL OR track_id <> prev) AND ts IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, listeners DESC, track_id) AS rank FROM totals
),
titles AS (
    SELECT track_id, track_name, artists FROM tracks_raw
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1
)
SELECT r.week, CAST(r.rank AS INTEGER) AS rank, r.track_id, t.track_name, t.artists, r.plays, r.listeners, CAST(b.rank AS INTEGER) AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.track_id = r.track_id AND b.week = r.week - 7 LEFT JOIN titles t ON t.track_id = r.track_id
WHERE r.rank <= 50
