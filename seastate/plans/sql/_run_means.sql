{{cell_lookup}},
-- Every run: distinct cube rows joined to the lookup, 10-200 m deep, strict mean per step.
runs AS (
    SELECT c.run, DATE '1900-01-01' + CAST(floor(c.ocean_time / 86400) AS INTEGER) AS date,
           l.Ecosystem_Subarea AS Ecosystem_sub, c.temp
    FROM (SELECT DISTINCT * FROM bottom_temp_cube) c JOIN lookup l USING (xi_rho, eta_rho)
    WHERE l.depth BETWEEN -200 AND -10
),
run_means AS (
    SELECT run, date, Ecosystem_sub, CASE WHEN count(temp) = count(*) THEN avg(temp) END AS meanbt, count(*) AS cells
    FROM runs GROUP BY run, date, Ecosystem_sub
)
