-- Reference: quartiles and Tukey fences of duration in minutes.
, q AS (
    SELECT quantile_cont(duration_ms / 60000.0, 0.25) AS q1, quantile_cont(duration_ms / 60000.0, 0.75) AS q3
    FROM tracks_unique
)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (WHERE duration_ms / 60000.0 < q1 - 1.5 * (q3 - q1)) AS below,
       count(*) FILTER (WHERE duration_ms / 60000.0 > q3 + 1.5 * (q3 - q1)) AS above,
       count(*) FILTER (WHERE duration_ms / 60000.0 < 0.5) AS under_half_min,
       count(*) FILTER (WHERE duration_ms / 60000.0 > 15) AS over_15_min
FROM tracks_unique CROSS JOIN q GROUP BY q1, q3
