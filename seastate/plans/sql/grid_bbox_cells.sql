-- Cells east of the date line inside the Bering Sea subareas' bounding box.
WITH v AS (
    SELECT unnest(flatten(rings)) AS p FROM marine_areas
    WHERE Ecosystem_Subarea IN ('Northern Bering Sea', 'Southeastern Bering Sea')
), b AS (SELECT min(p.x) AS minlon, max(p.x) AS maxlon, min(p.y) AS minlat, max(p.y) AS maxlat FROM v)
SELECT xi_rho, eta_rho, lon_rho - 360 AS lon, lat_rho AS lat
FROM rho_grid, b
WHERE lon_rho > 180 AND lon_rho - 360 BETWEEN minlon AND maxlon AND lat_rho BETWEEN minlat AND maxlat
