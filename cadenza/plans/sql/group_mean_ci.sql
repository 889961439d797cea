-- Reference: mean popularity per macro-genre with its confidence interval.
SELECT macro_genre, count(*) AS n, avg(popularity) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(popularity) END AS sd,
       CASE WHEN count(*) >= 2 THEN stddev_samp(popularity) / sqrt(count(*)) END AS se,
       CASE WHEN count(*) >= 2 THEN 1.96 * stddev_samp(popularity) / sqrt(count(*)) END AS ci95,
       CASE WHEN count(*) >= 2 THEN avg(popularity) - 1.96 * stddev_samp(popularity) / sqrt(count(*)) END AS low,
       CASE WHEN count(*) >= 2 THEN avg(popularity) + 1.96 * stddev_samp(popularity) / sqrt(count(*)) END AS high
FROM tracks_model GROUP BY macro_genre
