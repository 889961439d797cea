-- Reference: the final catalogue.
SELECT * FROM tracks_final
