WITH {{chl_grid}}
SELECT hemisphere, longitude, latitude FROM grid
