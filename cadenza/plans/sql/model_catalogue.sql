-- Reference: the modelling table.
SELECT * FROM tracks_model
