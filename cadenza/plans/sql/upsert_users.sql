-- standalone reference: merged users table.
WITH upd AS (SELECT DISTINCT * FROM user_updates),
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
       coalesce(CAST(p.created_at AS TIMESTAMP), CAST(least(l.fu, h.fl) AS TIMESTAMP)) AS created_at,
       coalesce(l.d, p.description) AS description,
       coalesce(l.s, p.is_synthetic) AS is_synthetic,
       p.user_name IS NULL AS is_new
FROM names n LEFT JOIN user_profiles p USING (user_name) LEFT JOIN latest l USING (user_name)
LEFT JOIN heard h USING (user_name)
WHERE n.user_name IS NOT NULL
