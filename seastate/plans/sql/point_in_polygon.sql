-- Brute-force even-odd ray cast of every grid cell against every polygon edge.
WITH pts AS (
    SELECT xi_rho, eta_rho, CASE WHEN lon_rho > 180 THEN lon_rho - 360 ELSE lon_rho END AS longitude,
           lat_rho AS latitude
    FROM rho_grid
), rings AS (
    SELECT area_id, unnest(rings) AS ring FROM marine_areas
), ks AS (
    SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS k FROM rings WHERE len(ring) >= 2
), edges AS (
    SELECT area_id, ring[k].x AS x1, ring[k].y AS y1, ring[k % len(ring) + 1].x AS x2, ring[k % len(ring) + 1].y AS y2
    FROM ks
), hits AS (
    SELECT p.xi_rho, p.eta_rho, e.area_id
    FROM pts p JOIN edges e
      ON (e.y1 > p.latitude) <> (e.y2 > p.latitude)
     AND p.longitude < e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT p.xi_rho, p.eta_rho, p.longitude, p.latitude, h.area_id
FROM pts p LEFT JOIN hits h USING (xi_rho, eta_rho)
