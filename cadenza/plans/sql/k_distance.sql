-- Reference: distance to the fifth nearest point counting the point itself.
, d AS (
    SELECT a.track_id,
           sqrt((a.z1-b.z1)^2+(a.z2-b.z2)^2+(a.z3-b.z3)^2+(a.z4-b.z4)^2+(a.z5-b.z5)^2+(a.z6-b.z6)^2+(a.z7-b.z7)^2+(a.z8-b.z8)^2+(a.z9-b.z9)^2) AS dist
    FROM feature_index a JOIN feature_index b ON a.track_id <> b.track_id
),
kd AS (
    SELECT track_id, dist AS k_distance FROM d
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY dist) = 4
),
allp AS (SELECT f.track_id, kd.k_distance FROM feature_index f LEFT JOIN kd USING (track_id))
SELECT track_id, k_distance, (SELECT quantile_cont(k_distance, 0.9) FROM allp) AS eps_estimate FROM allp
