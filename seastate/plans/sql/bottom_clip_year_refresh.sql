WITH {{bottom_clip}}
SELECT CAST(year(date) AS INTEGER) AS year, * FROM clip
