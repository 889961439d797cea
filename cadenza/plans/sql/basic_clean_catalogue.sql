-- Reference: one row per track after name filtering and tempo imputation.
SELECT * FROM tracks_unique
