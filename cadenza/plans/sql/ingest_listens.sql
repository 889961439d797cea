-- standalone reference: accepted listens after de-duplication, quarantine and repeat refusal.
WITH once AS (
    SELECT * FROM listens QUALIFY row_number() OVER (PARTITION BY listen_id ORDER BY received_at) = 1
),
valid AS (SELECT * FROM once WHERE track_id IS NOT NULL),
marked AS (
    SELECT v.*, coalesce(lag(v.track_id) OVER (PARTITION BY v.user_name ORDER BY v.seq, v.listen_id), p.history[1]) AS prev
    FROM valid v LEFT JOIN user_profiles p ON v.user_name = p.user_name
)
SELECT listen_id, user_name, track_id, seq, ts, received_at, source
FROM marked WHERE prev IS NULL OR track_id <> prev
