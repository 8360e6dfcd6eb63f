WITH {{bottom_surface}}
SELECT * FROM pairs
