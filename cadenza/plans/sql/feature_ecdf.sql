-- Reference: empirical distribution of popularity.
SELECT popularity AS value, count(*) AS count,
       CAST(sum(count(*)) OVER (ORDER BY popularity) AS BIGINT) AS cum_count,
       sum(count(*)) OVER (ORDER BY popularity) / (SELECT count(*) FROM tracks_model) AS ecdf
FROM tracks_model GROUP BY popularity
