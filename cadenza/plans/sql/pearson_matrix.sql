-- Reference: pairwise Pearson correlation over pairwise-complete rows.
, x AS (SELECT CAST(popularity AS DOUBLE) AS popularity, CAST(duration_ms AS DOUBLE) AS duration_ms, CAST(explicit AS DOUBLE) AS explicit, CAST(danceability AS DOUBLE) AS danceability, CAST(energy AS DOUBLE) AS energy, CAST(key AS DOUBLE) AS key, CAST(loudness AS DOUBLE) AS loudness, CAST(mode AS DOUBLE) AS mode, CAST(speechiness AS DOUBLE) AS speechiness, CAST(acousticness AS DOUBLE) AS acousticness, CAST(instrumentalness AS DOUBLE) AS instrumentalness, CAST(liveness AS DOUBLE) AS liveness, CAST(valence AS DOUBLE) AS valence, CAST(tempo AS DOUBLE) AS tempo, CAST(time_signature AS DOUBLE) AS time_signature FROM tracks_unique),
pr AS (
    SELECT 'popularity' AS a, 'popularity' AS b, regr_count(popularity, popularity) AS n, regr_sxy(popularity, popularity) AS sxy, regr_sxx(popularity, popularity) AS sxx, regr_syy(popularity, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'duration_ms' AS b, regr_count(duration_ms, popularity) AS n, regr_sxy(duration_ms, popularity) AS sxy, regr_sxx(duration_ms, popularity) AS sxx, regr_syy(duration_ms, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'explicit' AS b, regr_count(explicit, popularity) AS n, regr_sxy(explicit, popularity) AS sxy, regr_sxx(explicit, popularity) AS sxx, regr_syy(explicit, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'danceability' AS b, regr_count(danceability, popularity) AS n, regr_sxy(danceability, popularity) AS sxy, regr_sxx(danceability, popularity) AS sxx, regr_syy(danceability, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'energy' AS b, regr_count(energy, popularity) AS n, regr_sxy(energy, popularity) AS sxy, regr_sxx(energy, popularity) AS sxx, regr_syy(energy, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'key' AS b, regr_count(key, popularity) AS n, regr_sxy(key, popularity) AS sxy, regr_sxx(key, popularity) AS sxx, regr_syy(key, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'loudness' AS b, regr_count(loudness, popularity) AS n, regr_sxy(loudness, popularity) AS sxy, regr_sxx(loudness, popularity) AS sxx, regr_syy(loudness, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'mode' AS b, regr_count(mode, popularity) AS n, regr_sxy(mode, popularity) AS sxy, regr_sxx(mode, popularity) AS sxx, regr_syy(mode, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'speechiness' AS b, regr_count(speechiness, popularity) AS n, regr_sxy(speechiness, popularity) AS sxy, regr_sxx(speechiness, popularity) AS sxx, regr_syy(speechiness, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'acousticness' AS b, regr_count(acousticness, popularity) AS n, regr_sxy(acousticness, popularity) AS sxy, regr_sxx(acousticness, popularity) AS sxx, regr_syy(acousticness, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, popularity) AS n, regr_sxy(instrumentalness, popularity) AS sxy, regr_sxx(instrumentalness, popularity) AS sxx, regr_syy(instrumentalness, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'liveness' AS b, regr_count(liveness, popularity) AS n, regr_sxy(liveness, popularity) AS sxy, regr_sxx(liveness, popularity) AS sxx, regr_syy(liveness, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'valence' AS b, regr_count(valence, popularity) AS n, regr_sxy(valence, popularity) AS sxy, regr_sxx(valence, popularity) AS sxx, regr_syy(valence, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'tempo' AS b, regr_count(tempo, popularity) AS n, regr_sxy(tempo, popularity) AS sxy, regr_sxx(tempo, popularity) AS sxx, regr_syy(tempo, popularity) AS syy FROM x
    UNION ALL
    SELECT 'popularity' AS a, 'time_signature' AS b, regr_count(time_signature, popularity) AS n, regr_sxy(time_signature, popularity) AS sxy, regr_sxx(time_signature, popularity) AS sxx, regr_syy(time_signature, popularity) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'duration_ms' AS b, regr_count(duration_ms, duration_ms) AS n, regr_sxy(duration_ms, duration_ms) AS sxy, regr_sxx(duration_ms, duration_ms) AS sxx, regr_syy(duration_ms, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'explicit' AS b, regr_count(explicit, duration_ms) AS n, regr_sxy(explicit, duration_ms) AS sxy, regr_sxx(explicit, duration_ms) AS sxx, regr_syy(explicit, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'danceability' AS b, regr_count(danceability, duration_ms) AS n, regr_sxy(danceability, duration_ms) AS sxy, regr_sxx(danceability, duration_ms) AS sxx, regr_syy(danceability, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'energy' AS b, regr_count(energy, duration_ms) AS n, regr_sxy(energy, duration_ms) AS sxy, regr_sxx(energy, duration_ms) AS sxx, regr_syy(energy, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'key' AS b, regr_count(key, duration_ms) AS n, regr_sxy(key, duration_ms) AS sxy, regr_sxx(key, duration_ms) AS sxx, regr_syy(key, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'loudness' AS b, regr_count(loudness, duration_ms) AS n, regr_sxy(loudness, duration_ms) AS sxy, regr_sxx(loudness, duration_ms) AS sxx, regr_syy(loudness, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'mode' AS b, regr_count(mode, duration_ms) AS n, regr_sxy(mode, duration_ms) AS sxy, regr_sxx(mode, duration_ms) AS sxx, regr_syy(mode, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'speechiness' AS b, regr_count(speechiness, duration_ms) AS n, regr_sxy(speechiness, duration_ms) AS sxy, regr_sxx(speechiness, duration_ms) AS sxx, regr_syy(speechiness, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'acousticness' AS b, regr_count(acousticness, duration_ms) AS n, regr_sxy(acousticness, duration_ms) AS sxy, regr_sxx(acousticness, duration_ms) AS sxx, regr_syy(acousticness, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, duration_ms) AS n, regr_sxy(instrumentalness, duration_ms) AS sxy, regr_sxx(instrumentalness, duration_ms) AS sxx, regr_syy(instrumentalness, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'liveness' AS b, regr_count(liveness, duration_ms) AS n, regr_sxy(liveness, duration_ms) AS sxy, regr_sxx(liveness, duration_ms) AS sxx, regr_syy(liveness, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'valence' AS b, regr_count(valence, duration_ms) AS n, regr_sxy(valence, duration_ms) AS sxy, regr_sxx(valence, duration_ms) AS sxx, regr_syy(valence, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'tempo' AS b, regr_count(tempo, duration_ms) AS n, regr_sxy(tempo, duration_ms) AS sxy, regr_sxx(tempo, duration_ms) AS sxx, regr_syy(tempo, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'duration_ms' AS a, 'time_signature' AS b, regr_count(time_signature, duration_ms) AS n, regr_sxy(time_signature, duration_ms) AS sxy, regr_sxx(time_signature, duration_ms) AS sxx, regr_syy(time_signature, duration_ms) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'explicit' AS b, regr_count(explicit, explicit) AS n, regr_sxy(explicit, explicit) AS sxy, regr_sxx(explicit, explicit) AS sxx, regr_syy(explicit, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'danceability' AS b, regr_count(danceability, explicit) AS n, regr_sxy(danceability, explicit) AS sxy, regr_sxx(danceability, explicit) AS sxx, regr_syy(danceability, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'energy' AS b, regr_count(energy, explicit) AS n, regr_sxy(energy, explicit) AS sxy, regr_sxx(energy, explicit) AS sxx, regr_syy(energy, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'key' AS b, regr_count(key, explicit) AS n, regr_sxy(key, explicit) AS sxy, regr_sxx(key, explicit) AS sxx, regr_syy(key, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'loudness' AS b, regr_count(loudness, explicit) AS n, regr_sxy(loudness, explicit) AS sxy, regr_sxx(loudness, explicit) AS sxx, regr_syy(loudness, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'mode' AS b, regr_count(mode, explicit) AS n, regr_sxy(mode, explicit) AS sxy, regr_sxx(mode, explicit) AS sxx, regr_syy(mode, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'speechiness' AS b, regr_count(speechiness, explicit) AS n, regr_sxy(speechiness, explicit) AS sxy, regr_sxx(speechiness, explicit) AS sxx, regr_syy(speechiness, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'acousticness' AS b, regr_count(acousticness, explicit) AS n, regr_sxy(acousticness, explicit) AS sxy, regr_sxx(acousticness, explicit) AS sxx, regr_syy(acousticness, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, explicit) AS n, regr_sxy(instrumentalness, explicit) AS sxy, regr_sxx(instrumentalness, explicit) AS sxx, regr_syy(instrumentalness, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'liveness' AS b, regr_count(liveness, explicit) AS n, regr_sxy(liveness, explicit) AS sxy, regr_sxx(liveness, explicit) AS sxx, regr_syy(liveness, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'valence' AS b, regr_count(valence, explicit) AS n, regr_sxy(valence, explicit) AS sxy, regr_sxx(valence, explicit) AS sxx, regr_syy(valence, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'tempo' AS b, regr_count(tempo, explicit) AS n, regr_sxy(tempo, explicit) AS sxy, regr_sxx(tempo, explicit) AS sxx, regr_syy(tempo, explicit) AS syy FROM x
    UNION ALL
    SELECT 'explicit' AS a, 'time_signature' AS b, regr_count(time_signature, explicit) AS n, regr_sxy(time_signature, explicit) AS sxy, regr_sxx(time_signature, explicit) AS sxx, regr_syy(time_signature, explicit) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'danceability' AS b, regr_count(danceability, danceability) AS n, regr_sxy(danceability, danceability) AS sxy, regr_sxx(danceability, danceability) AS sxx, regr_syy(danceability, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'energy' AS b, regr_count(energy, danceability) AS n, regr_sxy(energy, danceability) AS sxy, regr_sxx(energy, danceability) AS sxx, regr_syy(energy, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'key' AS b, regr_count(key, danceability) AS n, regr_sxy(key, danceability) AS sxy, regr_sxx(key, danceability) AS sxx, regr_syy(key, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'loudness' AS b, regr_count(loudness, danceability) AS n, regr_sxy(loudness, danceability) AS sxy, regr_sxx(loudness, danceability) AS sxx, regr_syy(loudness, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'mode' AS b, regr_count(mode, danceability) AS n, regr_sxy(mode, danceability) AS sxy, regr_sxx(mode, danceability) AS sxx, regr_syy(mode, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'speechiness' AS b, regr_count(speechiness, danceability) AS n, regr_sxy(speechiness, danceability) AS sxy, regr_sxx(speechiness, danceability) AS sxx, regr_syy(speechiness, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'acousticness' AS b, regr_count(acousticness, danceability) AS n, regr_sxy(acousticness, danceability) AS sxy, regr_sxx(acousticness, danceability) AS sxx, regr_syy(acousticness, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, danceability) AS n, regr_sxy(instrumentalness, danceability) AS sxy, regr_sxx(instrumentalness, danceability) AS sxx, regr_syy(instrumentalness, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'liveness' AS b, regr_count(liveness, danceability) AS n, regr_sxy(liveness, danceability) AS sxy, regr_sxx(liveness, danceability) AS sxx, regr_syy(liveness, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'valence' AS b, regr_count(valence, danceability) AS n, regr_sxy(valence, danceability) AS sxy, regr_sxx(valence, danceability) AS sxx, regr_syy(valence, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'tempo' AS b, regr_count(tempo, danceability) AS n, regr_sxy(tempo, danceability) AS sxy, regr_sxx(tempo, danceability) AS sxx, regr_syy(tempo, danceability) AS syy FROM x
    UNION ALL
    SELECT 'danceability' AS a, 'time_signature' AS b, regr_count(time_signature, danceability) AS n, regr_sxy(time_signature, danceability) AS sxy, regr_sxx(time_signature, danceability) AS sxx, regr_syy(time_signature, danceability) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'energy' AS b, regr_count(energy, energy) AS n, regr_sxy(energy, energy) AS sxy, regr_sxx(energy, energy) AS sxx, regr_syy(energy, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'key' AS b, regr_count(key, energy) AS n, regr_sxy(key, energy) AS sxy, regr_sxx(key, energy) AS sxx, regr_syy(key, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'loudness' AS b, regr_count(loudness, energy) AS n, regr_sxy(loudness, energy) AS sxy, regr_sxx(loudness, energy) AS sxx, regr_syy(loudness, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'mode' AS b, regr_count(mode, energy) AS n, regr_sxy(mode, energy) AS sxy, regr_sxx(mode, energy) AS sxx, regr_syy(mode, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'speechiness' AS b, regr_count(speechiness, energy) AS n, regr_sxy(speechiness, energy) AS sxy, regr_sxx(speechiness, energy) AS sxx, regr_syy(speechiness, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'acousticness' AS b, regr_count(acousticness, energy) AS n, regr_sxy(acousticness, energy) AS sxy, regr_sxx(acousticness, energy) AS sxx, regr_syy(acousticness, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, energy) AS n, regr_sxy(instrumentalness, energy) AS sxy, regr_sxx(instrumentalness, energy) AS sxx, regr_syy(instrumentalness, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'liveness' AS b, regr_count(liveness, energy) AS n, regr_sxy(liveness, energy) AS sxy, regr_sxx(liveness, energy) AS sxx, regr_syy(liveness, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'valence' AS b, regr_count(valence, energy) AS n, regr_sxy(valence, energy) AS sxy, regr_sxx(valence, energy) AS sxx, regr_syy(valence, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'tempo' AS b, regr_count(tempo, energy) AS n, regr_sxy(tempo, energy) AS sxy, regr_sxx(tempo, energy) AS sxx, regr_syy(tempo, energy) AS syy FROM x
    UNION ALL
    SELECT 'energy' AS a, 'time_signature' AS b, regr_count(time_signature, energy) AS n, regr_sxy(time_signature, energy) AS sxy, regr_sxx(time_signature, energy) AS sxx, regr_syy(time_signature, energy) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'key' AS b, regr_count(key, key) AS n, regr_sxy(key, key) AS sxy, regr_sxx(key, key) AS sxx, regr_syy(key, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'loudness' AS b, regr_count(loudness, key) AS n, regr_sxy(loudness, key) AS sxy, regr_sxx(loudness, key) AS sxx, regr_syy(loudness, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'mode' AS b, regr_count(mode, key) AS n, regr_sxy(mode, key) AS sxy, regr_sxx(mode, key) AS sxx, regr_syy(mode, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'speechiness' AS b, regr_count(speechiness, key) AS n, regr_sxy(speechiness, key) AS sxy, regr_sxx(speechiness, key) AS sxx, regr_syy(speechiness, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'acousticness' AS b, regr_count(acousticness, key) AS n, regr_sxy(acousticness, key) AS sxy, regr_sxx(acousticness, key) AS sxx, regr_syy(acousticness, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, key) AS n, regr_sxy(instrumentalness, key) AS sxy, regr_sxx(instrumentalness, key) AS sxx, regr_syy(instrumentalness, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'liveness' AS b, regr_count(liveness, key) AS n, regr_sxy(liveness, key) AS sxy, regr_sxx(liveness, key) AS sxx, regr_syy(liveness, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'valence' AS b, regr_count(valence, key) AS n, regr_sxy(valence, key) AS sxy, regr_sxx(valence, key) AS sxx, regr_syy(valence, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'tempo' AS b, regr_count(tempo, key) AS n, regr_sxy(tempo, key) AS sxy, regr_sxx(tempo, key) AS sxx, regr_syy(tempo, key) AS syy FROM x
    UNION ALL
    SELECT 'key' AS a, 'time_signature' AS b, regr_count(time_signature, key) AS n, regr_sxy(time_signature, key) AS sxy, regr_sxx(time_signature, key) AS sxx, regr_syy(time_signature, key) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'loudness' AS b, regr_count(loudness, loudness) AS n, regr_sxy(loudness, loudness) AS sxy, regr_sxx(loudness, loudness) AS sxx, regr_syy(loudness, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'mode' AS b, regr_count(mode, loudness) AS n, regr_sxy(mode, loudness) AS sxy, regr_sxx(mode, loudness) AS sxx, regr_syy(mode, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'speechiness' AS b, regr_count(speechiness, loudness) AS n, regr_sxy(speechiness, loudness) AS sxy, regr_sxx(speechiness, loudness) AS sxx, regr_syy(speechiness, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'acousticness' AS b, regr_count(acousticness, loudness) AS n, regr_sxy(acousticness, loudness) AS sxy, regr_sxx(acousticness, loudness) AS sxx, regr_syy(acousticness, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, loudness) AS n, regr_sxy(instrumentalness, loudness) AS sxy, regr_sxx(instrumentalness, loudness) AS sxx, regr_syy(instrumentalness, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'liveness' AS b, regr_count(liveness, loudness) AS n, regr_sxy(liveness, loudness) AS sxy, regr_sxx(liveness, loudness) AS sxx, regr_syy(liveness, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'valence' AS b, regr_count(valence, loudness) AS n, regr_sxy(valence, loudness) AS sxy, regr_sxx(valence, loudness) AS sxx, regr_syy(valence, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'tempo' AS b, regr_count(tempo, loudness) AS n, regr_sxy(tempo, loudness) AS sxy, regr_sxx(tempo, loudness) AS sxx, regr_syy(tempo, loudness) AS syy FROM x
    UNION ALL
    SELECT 'loudness' AS a, 'time_signature' AS b, regr_count(time_signature, loudness) AS n, regr_sxy(time_signature, loudness) AS sxy, regr_sxx(time_signature, loudness) AS sxx, regr_syy(time_signature, loudness) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'mode' AS b, regr_count(mode, mode) AS n, regr_sxy(mode, mode) AS sxy, regr_sxx(mode, mode) AS sxx, regr_syy(mode, mode) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'speechiness' AS b, regr_count(speechiness, mode) AS n, regr_sxy(speechiness, mode) AS sxy, regr_sxx(speechiness, mode) AS sxx, regr_syy(speechiness, mode) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'acousticness' AS b, regr_count(acousticness, mode) AS n, regr_sxy(acousticness, mode) AS sxy, regr_sxx(acousticness, mode) AS sxx, regr_syy(acousticness, mode) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, mode) AS n, regr_sxy(instrumentalness, mode) AS sxy, regr_sxx(instrumentalness, mode) AS sxx, regr_syy(instrumentalness, mode) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'liveness' AS b, regr_count(liveness, mode) AS n, regr_sxy(liveness, mode) AS sxy, regr_sxx(liveness, mode) AS sxx, regr_syy(liveness, mode) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'valence' AS b, regr_count(valence, mode) AS n, regr_sxy(valence, mode) AS sxy, regr_sxx(valence, mode) AS sxx, regr_syy(valence, mode) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'tempo' AS b, regr_count(tempo, mode) AS n, regr_sxy(tempo, mode) AS sxy, regr_sxx(tempo, mode) AS sxx, regr_syy(tempo, mode) AS syy FROM x
    UNION ALL
    SELECT 'mode' AS a, 'time_signature' AS b, regr_count(time_signature, mode) AS n, regr_sxy(time_signature, mode) AS sxy, regr_sxx(time_signature, mode) AS sxx, regr_syy(time_signature, mode) AS syy FROM x
    UNION ALL
    SELECT 'speechiness' AS a, 'speechiness' AS b, regr_count(speechiness, speechiness) AS n, regr_sxy(speechiness, speechiness) AS sxy, regr_sxx(speechiness, speechiness) AS sxx, regr_syy(speechiness, speechiness) AS syy FROM x
    UNION ALL
    SELECT 'speechiness' AS a, 'acousticness' AS b, regr_count(acousticness, speechiness) AS n, regr_sxy(acousticness, speechiness) AS sxy, regr_sxx(acousticness, speechiness) AS sxx, regr_syy(acousticness, speechiness) AS syy FROM x
    UNION ALL
    SELECT 'speechiness' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, speechiness) AS n, regr_sxy(instrumentalness, speechiness) AS sxy, regr_sxx(instrumentalness, speechiness) AS sxx, regr_syy(instrumentalness, speechiness) AS syy FROM x
    UNION ALL
    SELECT 'speechiness' AS a, 'liveness' AS b, regr_count(liveness, speechiness) AS n, regr_sxy(liveness, speechiness) AS sxy, regr_sxx(liveness, speechiness) AS sxx, regr_syy(liveness, speechiness) AS syy FROM x
    UNION ALL
    SELECT 'speechiness' AS a, 'valence' AS b, regr_count(valence, speechiness) AS n, regr_sxy(valence, speechiness) AS sxy, regr_sxx(valence, speechiness) AS sxx, regr_syy(valence, speechiness) AS syy FROM x
    UNION ALL
    SELECT 'speechiness' AS a, 'tempo' AS b, regr_count(tempo, speechiness) AS n, regr_sxy(tempo, speechiness) AS sxy, regr_sxx(tempo, speechiness) AS sxx, regr_syy(tempo, speechiness) AS syy FROM x
    UNION ALL
    SELECT 'speechiness' AS a, 'time_signature' AS b, regr_count(time_signature, speechiness) AS n, regr_sxy(time_signature, speechiness) AS sxy, regr_sxx(time_signature, speechiness) AS sxx, regr_syy(time_signature, speechiness) AS syy FROM x
    UNION ALL
    SELECT 'acousticness' AS a, 'acousticness' AS b, regr_count(acousticness, acousticness) AS n, regr_sxy(acousticness, acousticness) AS sxy, regr_sxx(acousticness, acousticness) AS sxx, regr_syy(acousticness, acousticness) AS syy FROM x
    UNION ALL
    SELECT 'acousticness' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, acousticness) AS n, regr_sxy(instrumentalness, acousticness) AS sxy, regr_sxx(instrumentalness, acousticness) AS sxx, regr_syy(instrumentalness, acousticness) AS syy FROM x
    UNION ALL
    SELECT 'acousticness' AS a, 'liveness' AS b, regr_count(liveness, acousticness) AS n, regr_sxy(liveness, acousticness) AS sxy, regr_sxx(liveness, acousticness) AS sxx, regr_syy(liveness, acousticness) AS syy FROM x
    UNION ALL
    SELECT 'acousticness' AS a, 'valence' AS b, regr_count(valence, acousticness) AS n, regr_sxy(valence, acousticness) AS sxy, regr_sxx(valence, acousticness) AS sxx, regr_syy(valence, acousticness) AS syy FROM x
    UNION ALL
    SELECT 'acousticness' AS a, 'tempo' AS b, regr_count(tempo, acousticness) AS n, regr_sxy(tempo, acousticness) AS sxy, regr_sxx(tempo, acousticness) AS sxx, regr_syy(tempo, acousticness) AS syy FROM x
    UNION ALL
    SELECT 'acousticness' AS a, 'time_signature' AS b, regr_count(time_signature, acousticness) AS n, regr_sxy(time_signature, acousticness) AS sxy, regr_sxx(time_signature, acousticness) AS sxx, regr_syy(time_signature, acousticness) AS syy FROM x
    UNION ALL
    SELECT 'instrumentalness' AS a, 'instrumentalness' AS b, regr_count(instrumentalness, instrumentalness) AS n, regr_sxy(instrumentalness, instrumentalness) AS sxy, regr_sxx(instrumentalness, instrumentalness) AS sxx, regr_syy(instrumentalness, instrumentalness) AS syy FROM x
    UNION ALL
    SELECT 'instrumentalness' AS a, 'liveness' AS b, regr_count(liveness, instrumentalness) AS n, regr_sxy(liveness, instrumentalness) AS sxy, regr_sxx(liveness, instrumentalness) AS sxx, regr_syy(liveness, instrumentalness) AS syy FROM x
    UNION ALL
    SELECT 'instrumentalness' AS a, 'valence' AS b, regr_count(valence, instrumentalness) AS n, regr_sxy(valence, instrumentalness) AS sxy, regr_sxx(valence, instrumentalness) AS sxx, regr_syy(valence, instrumentalness) AS syy FROM x
    UNION ALL
    SELECT 'instrumentalness' AS a, 'tempo' AS b, regr_count(tempo, instrumentalness) AS n, regr_sxy(tempo, instrumentalness) AS sxy, regr_sxx(tempo, instrumentalness) AS sxx, regr_syy(tempo, instrumentalness) AS syy FROM x
    UNION ALL
    SELECT 'instrumentalness' AS a, 'time_signature' AS b, regr_count(time_signature, instrumentalness) AS n, regr_sxy(time_signature, instrumentalness) AS sxy, regr_sxx(time_signature, instrumentalness) AS sxx, regr_syy(time_signature, instrumentalness) AS syy FROM x
    UNION ALL
    SELECT 'liveness' AS a, 'liveness' AS b, regr_count(liveness, liveness) AS n, regr_sxy(liveness, liveness) AS sxy, regr_sxx(liveness, liveness) AS sxx, regr_syy(liveness, liveness) AS syy FROM x
    UNION ALL
    SELECT 'liveness' AS a, 'valence' AS b, regr_count(valence, liveness) AS n, regr_sxy(valence, liveness) AS sxy, regr_sxx(valence, liveness) AS sxx, regr_syy(valence, liveness) AS syy FROM x
    UNION ALL
    SELECT 'liveness' AS a, 'tempo' AS b, regr_count(tempo, liveness) AS n, regr_sxy(tempo, liveness) AS sxy, regr_sxx(tempo, liveness) AS sxx, regr_syy(tempo, liveness) AS syy FROM x
    UNION ALL
    SELECT 'liveness' AS a, 'time_signature' AS b, regr_count(time_signature, liveness) AS n, regr_sxy(time_signature, liveness) AS sxy, regr_sxx(time_signature, liveness) AS sxx, regr_syy(time_signature, liveness) AS syy FROM x
    UNION ALL
    SELECT 'valence' AS a, 'valence' AS b, regr_count(valence, valence) AS n, regr_sxy(valence, valence) AS sxy, regr_sxx(valence, valence) AS sxx, regr_syy(valence, valence) AS syy FROM x
    UNION ALL
    SELECT 'valence' AS a, 'tempo' AS b, regr_count(tempo, valence) AS n, regr_sxy(tempo, valence) AS sxy, regr_sxx(tempo, valence) AS sxx, regr_syy(tempo, valence) AS syy FROM x
    UNION ALL
    SELECT 'valence' AS a, 'time_signature' AS b, regr_count(time_signature, valence) AS n, regr_sxy(time_signature, valence) AS sxy, regr_sxx(time_signature, valence) AS sxx, regr_syy(time_signature, valence) AS syy FROM x
    UNION ALL
    SELECT 'tempo' AS a, 'tempo' AS b, regr_count(tempo, tempo) AS n, regr_sxy(tempo, tempo) AS sxy, regr_sxx(tempo, tempo) AS sxx, regr_syy(tempo, tempo) AS syy FROM x
    UNION ALL
    SELECT 'tempo' AS a, 'time_signature' AS b, regr_count(time_signature, tempo) AS n, regr_sxy(time_signature, tempo) AS sxy, regr_sxx(time_signature, tempo) AS sxx, regr_syy(time_signature, tempo) AS syy FROM x
    UNION ALL
    SELECT 'time_signature' AS a, 'time_signature' AS b, regr_count(time_signature, time_signature) AS n, regr_sxy(time_signature, time_signature) AS sxy, regr_sxx(time_signature, time_signature) AS sxx, regr_syy(time_signature, time_signature) AS syy FROM x
),
res AS (
    SELECT a, b, n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM pr
)
SELECT a AS col_a, b AS col_b, n, r FROM res
UNION ALL
SELECT b, a, n, r FROM res WHERE a <> b
