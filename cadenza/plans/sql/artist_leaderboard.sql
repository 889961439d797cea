-- Reference: top twenty primary artists by track count.
, g AS (
    SELECT regexp_replace(split_part(artists, ';', 1), '^\s+|\s+$', '', 'g') AS primary_artist, count(*) AS tracks,
           avg(popularity) AS mean_popularity, max(popularity) AS max_popularity
    FROM tracks_model WHERE artists IS NOT NULL GROUP BY 1
),
top AS (
    SELECT *, row_number() OVER (ORDER BY tracks DESC, primary_artist) AS count_rank FROM g
    QUALIFY count_rank <= 20
)
SELECT CAST(count_rank AS INTEGER) AS count_rank, primary_artist, tracks, mean_popularity, max_popularity,
       CAST(CASE WHEN row_number() OVER (ORDER BY mean_popularity DESC, count_rank) <= 3
            THEN row_number() OVER (ORDER BY mean_popularity DESC, count_rank) END AS INTEGER) AS best_rank
FROM top
