WITH {{bottom_surface}}
SELECT Ecosystem_sub, year2,
       CASE WHEN count(*) = count(diff) THEN min(doy2) FILTER (WHERE diff < 0) END AS crossdate
FROM season_days GROUP BY Ecosystem_sub, year2
