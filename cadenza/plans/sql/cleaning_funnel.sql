-- Reference: rows left and lost after each cleaning stage.
, counts AS (
    SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM tracks_raw) AS rows_left
    UNION ALL SELECT 2, 'null_names', (SELECT count(*) FROM named)
    UNION ALL SELECT 3, 'unique_track', (SELECT count(*) FROM tracks_unique)
    UNION ALL SELECT 4, 'duration', (SELECT count(*) FROM tracks_unique WHERE duration_ms / 60000.0 BETWEEN 0.5 AND 15)
    UNION ALL SELECT 5, 'loudness', (SELECT count(*) FROM plausible)
    UNION ALL SELECT 6, 'variants', (SELECT count(*) FROM originals)
    UNION ALL SELECT 7, 'title_artists', (SELECT count(*) FROM best_pair)
    UNION ALL SELECT 8, 'version_cap', (SELECT count(*) FROM tracks_final)
)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS BIGINT) AS rows_lost
FROM counts
