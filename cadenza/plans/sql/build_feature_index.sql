-- Reference: z-scored features of the recommendation catalogue.
SELECT track_id, track_name, artists, macro_genre, popularity, [z1, z2, z3, z4, z5, z6, z7, z8, z9] AS features
FROM feature_index
