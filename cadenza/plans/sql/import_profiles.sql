-- standalone reference: the long listens table of the profile store.
SELECT user_name, unnest(history) AS track_id,
       CAST(len(history) - generate_subscripts(history, 1) + 1 AS BIGINT) AS seq,
       CAST(NULL AS TIMESTAMPTZ) AS ts
FROM user_profiles
