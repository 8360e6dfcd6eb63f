-- Weekly cold-pool extent per subarea: distinct cells 10-200 m deep, those
-- with a temperature, those colder than 2 C, and the cold share.
WITH {{bottom_clip}},
cells AS (
    SELECT DISTINCT date, Ecosystem_sub, xi_rho, eta_rho, temp FROM clip WHERE depth BETWEEN -200 AND -10
)
SELECT date, Ecosystem_sub, count(*) AS cells, count(temp) AS cells_with_temp,
       count(*) FILTER (WHERE temp < 2.0) AS cold_cells,
       CASE WHEN count(temp) > 0 THEN (count(*) FILTER (WHERE temp < 2.0)) / count(temp) END AS cold_share
FROM cells GROUP BY date, Ecosystem_sub
