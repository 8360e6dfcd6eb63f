-- Model cells east of the date line inside the Bering Sea subareas' bounding box,
-- matched to the containing subarea polygons by a brute-force even-odd ray cast,
-- with the bilinear depth of the west bathymetry box.
lk_polys AS (
    SELECT area_id, Ecosystem_Subarea, BSIERP_ID, rings FROM marine_areas
    WHERE Ecosystem_Subarea IN ('Northern Bering Sea', 'Southeastern Bering Sea')
), lk_v AS (
    SELECT unnest(flatten(rings)) AS p FROM lk_polys
), lk_box AS (
    SELECT min(p.x) AS minlon, max(p.x) AS maxlon, min(p.y) AS minlat, max(p.y) AS maxlat FROM lk_v
), lk_cells AS (
    SELECT xi_rho, eta_rho, lat_rho, lon_rho - 360 AS lon_rho
    FROM rho_grid, lk_box
    WHERE lon_rho > 180 AND lon_rho - 360 BETWEEN minlon AND maxlon AND lat_rho BETWEEN minlat AND maxlat
), lk_rings AS (
    SELECT area_id, unnest(rings) AS ring FROM lk_polys
), lk_ks AS (
    SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS k FROM lk_rings WHERE len(ring) >= 2
), lk_edges AS (
    SELECT area_id, ring[k].x AS x1, ring[k].y AS y1, ring[k % len(ring) + 1].x AS x2, ring[k % len(ring) + 1].y AS y2
    FROM lk_ks
), lk_hits AS (
    SELECT c.xi_rho, c.eta_rho, e.area_id
    FROM lk_cells c JOIN lk_edges e
      ON (e.y1 > c.lat_rho) <> (e.y2 > c.lat_rho)
     AND c.lon_rho < e.x1 + (c.lat_rho - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
), lk_ij AS (
    SELECT xi_rho, eta_rho, (lon_rho + 180) / 0.1 AS gx, (lat_rho - 47.5) / 0.1 AS gy,
           CAST(least(floor((lon_rho + 180) / 0.1), 509) AS INTEGER) AS i0,
           CAST(least(floor((lat_rho - 47.5) / 0.1), 214) AS INTEGER) AS j0
    FROM lk_cells WHERE lon_rho BETWEEN -180 AND -129 AND lat_rho BETWEEN 47.5 AND 69
), lk_depth AS (
    SELECT xi_rho, eta_rho,
           round_even((1 - (gx - i0)) * (1 - (gy - j0)) * a.z + (gx - i0) * (1 - (gy - j0)) * b.z
                      + (1 - (gx - i0)) * (gy - j0) * c.z + (gx - i0) * (gy - j0) * d.z, 0) AS depth
    FROM lk_ij
    LEFT JOIN bathymetry a ON a.box = 'west' AND a.i = i0 AND a.j = j0
    LEFT JOIN bathymetry b ON b.box = 'west' AND b.i = i0 + 1 AND b.j = j0
    LEFT JOIN bathymetry c ON c.box = 'west' AND c.i = i0 AND c.j = j0 + 1
    LEFT JOIN bathymetry d ON d.box = 'west' AND d.i = i0 + 1 AND d.j = j0 + 1
), lookup AS (
    SELECT p.Ecosystem_Subarea, c.lat_rho, c.lon_rho, c.xi_rho, c.eta_rho, p.BSIERP_ID, d.depth
    FROM lk_cells c JOIN lk_hits h USING (xi_rho, eta_rho) JOIN lk_polys p ON p.area_id = h.area_id
    LEFT JOIN lk_depth d USING (xi_rho, eta_rho)
)
