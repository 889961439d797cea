-- standalone reference: current state in the profile shape.
WITH once AS (
    SELECT * FROM listens QUALIFY row_number() OVER (PARTITION BY listen_id ORDER BY received_at) = 1
),
valid AS (SELECT * FROM once WHERE track_id IS NOT NULL),
marked AS (
    SELECT v.*, coalesce(lag(v.track_id) OVER (PARTITION BY v.user_name ORDER BY v.seq, v.listen_id), p.history[1]) AS prev
    FROM valid v LEFT JOIN user_profiles p ON v.user_name = p.user_name
),
accepted AS (SELECT * FROM marked WHERE prev IS NULL OR track_id <> prev),
acc_hist AS (
    SELECT user_name, list(track_id ORDER BY seq DESC, listen_id DESC) AS h,
           arg_max(received_at, (seq, listen_id)) AS lu
    FROM accepted GROUP BY user_name
),
upd AS (SELECT DISTINCT * FROM user_updates),
names AS (
    SELECT user_name FROM user_profiles UNION SELECT user_name FROM upd UNION SELECT user_name FROM listens
),
latest AS (
    SELECT user_name,
           arg_max(description, (requested_at, update_id)) FILTER (WHERE description IS NOT NULL) AS d,
           arg_max(is_synthetic, (requested_at, update_id)) FILTER (WHERE is_synthetic IS NOT NULL) AS s,
           min(requested_at) AS fu
    FROM upd GROUP BY user_name
),
heard AS (SELECT user_name, min(received_at) AS fl FROM listens GROUP BY user_name)
SELECT n.user_name,
       list_concat(coalesce(a.h, []), coalesce(p.history, [])) AS history,
       strftime(coalesce(CAST(p.created_at AS TIMESTAMP), CAST(least(l.fu, h.fl) AS TIMESTAMP)), '%Y-%m-%dT%H:%M:%S.%f') AS created_at,
       coalesce(strftime(CAST(a.lu AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f'), p.last_updated) AS last_updated,
       coalesce(l.d, p.description) AS description,
       coalesce(l.s, p.is_synthetic) AS is_synthetic
FROM names n LEFT JOIN user_profiles p USING (user_name) LEFT JOIN latest l USING (user_name)
LEFT JOIN heard h USING (user_name) LEFT JOIN acc_hist a USING (user_name)
WHERE n.user_name IS NOT NULL
