{{cell_lookup}},
-- Distinct hindcast rows from 1985 on, joined to the lookup cells and dated.
cube_rows AS (
    SELECT DISTINCT xi_rho, eta_rho, ocean_time, temp FROM bottom_temp_cube
    WHERE run = 'hindcast' AND ocean_time >= 2682374400
), clip AS (
    SELECT c.xi_rho, c.eta_rho, c.ocean_time,
           DATE '1900-01-01' + CAST(floor(c.ocean_time / 86400) AS INTEGER) AS date, c.temp,
           l.Ecosystem_Subarea AS Ecosystem_sub, l.lat_rho, l.lon_rho, l.BSIERP_ID, l.depth
    FROM cube_rows c JOIN lookup l USING (xi_rho, eta_rho)
), weekly AS (
    SELECT date, Ecosystem_sub,
           CASE WHEN count(temp) = count(*) THEN avg(temp) END AS meanbt, count(*) AS cells
    FROM clip WHERE depth BETWEEN -200 AND -10 GROUP BY date, Ecosystem_sub
)
