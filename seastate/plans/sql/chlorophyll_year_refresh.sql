WITH {{chl_merge}}
SELECT * FROM merged WHERE year = (SELECT max(year) FROM cm_years)
