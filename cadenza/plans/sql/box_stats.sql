-- Reference: box-plot statistics of popularity per macro-genre.
, q AS (
    SELECT macro_genre, count(*) AS n, quantile_cont(popularity, 0.25) AS q1, quantile_cont(popularity, 0.5) AS median,
           quantile_cont(popularity, 0.75) AS q3 FROM tracks_model GROUP BY macro_genre
)
SELECT q.macro_genre, q.n, q.q1, q.median, q.q3,
       min(CAST(t.popularity AS DOUBLE)) FILTER (WHERE t.popularity >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(CAST(t.popularity AS DOUBLE)) FILTER (WHERE t.popularity <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE t.popularity < q.q1 - 1.5 * (q.q3 - q.q1) OR t.popularity > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN tracks_model t USING (macro_genre) GROUP BY q.macro_genre, q.n, q.q1, q.median, q.q3
