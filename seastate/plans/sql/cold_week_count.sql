WITH {{bottom_surface}}
SELECT Ecosystem_sub, year2, count(*) FILTER (WHERE diff < 0 OR diff IS NULL) AS colddays
FROM season_days GROUP BY Ecosystem_sub, year2
