-- Hindcast cells at the first time step.
WITH t AS (SELECT min(ocean_time) AS ocean_time FROM bottom_temp_cube WHERE run = 'hindcast')
SELECT DISTINCT c.xi_rho, c.eta_rho, c.ocean_time, c.temp
FROM bottom_temp_cube c JOIN t USING (ocean_time) WHERE c.run = 'hindcast'
