WITH {{bottom_surface}}
SELECT * FROM season_days
