-- Bilinear depth from the four raster nodes around each grid cell.
WITH pts AS (
    SELECT xi_rho, eta_rho, CASE WHEN lon_rho > 180 THEN lon_rho - 360 ELSE lon_rho END AS longitude,
           lat_rho AS latitude
    FROM rho_grid
), boxed AS (
    SELECT *,
      CASE WHEN longitude BETWEEN -180 AND -129 AND latitude BETWEEN 47.5 AND 69 THEN 'west'
           WHEN longitude BETWEEN 166 AND 180 AND latitude BETWEEN 46 AND 61 THEN 'east' END AS box,
      CASE WHEN longitude BETWEEN -180 AND -129 AND latitude BETWEEN 47.5 AND 69 THEN (longitude + 180) / 0.1
           WHEN longitude BETWEEN 166 AND 180 AND latitude BETWEEN 46 AND 61 THEN (longitude - 166) / 0.1 END AS gx,
      CASE WHEN longitude BETWEEN -180 AND -129 AND latitude BETWEEN 47.5 AND 69 THEN (latitude - 47.5) / 0.1
           WHEN longitude BETWEEN 166 AND 180 AND latitude BETWEEN 46 AND 61 THEN (latitude - 46) / 0.1 END AS gy,
      CASE WHEN longitude BETWEEN -180 AND -129 AND latitude BETWEEN 47.5 AND 69 THEN 509 ELSE 139 END AS ni,
      CASE WHEN longitude BETWEEN -180 AND -129 AND latitude BETWEEN 47.5 AND 69 THEN 214 ELSE 149 END AS nj
    FROM pts
), ij AS (
    SELECT *, CAST(least(floor(gx), ni) AS INTEGER) AS i0, CAST(least(floor(gy), nj) AS INTEGER) AS j0 FROM boxed
), w AS (
    SELECT ij.*, gx - i0 AS fx, gy - j0 AS fy,
           a.z AS z00, b.z AS z10, c.z AS z01, d.z AS z11
    FROM ij
    LEFT JOIN bathymetry a ON a.box = ij.box AND a.i = i0 AND a.j = j0
    LEFT JOIN bathymetry b ON b.box = ij.box AND b.i = i0 + 1 AND b.j = j0
    LEFT JOIN bathymetry c ON c.box = ij.box AND c.i = i0 AND c.j = j0 + 1
    LEFT JOIN bathymetry d ON d.box = ij.box AND d.i = i0 + 1 AND d.j = j0 + 1
)
SELECT xi_rho, eta_rho, longitude, latitude,
       (1 - fx) * (1 - fy) * z00 + fx * (1 - fy) * z10 + (1 - fx) * fy * z01 + fx * fy * z11 AS depth_raw,
       round_even((1 - fx) * (1 - fy) * z00 + fx * (1 - fy) * z10 + (1 - fx) * fy * z01 + fx * fy * z11, 0) AS depth
FROM w
