{{chl_grid}},
-- Grid points matched to every containing polygon by a brute-force even-odd ray cast,
-- one column group per polygon layer, with the bilinear depth of the point's box.
cl_rings AS (
    SELECT area_id, unnest(rings) AS ring FROM marine_areas
), cl_ks AS (
    SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS k FROM cl_rings WHERE len(ring) >= 2
), cl_edges AS (
    SELECT area_id, ring[k].x AS x1, ring[k].y AS y1, ring[k % len(ring) + 1].x AS x2, ring[k % len(ring) + 1].y AS y2
    FROM cl_ks
), cl_hits AS (
    SELECT g.longitude, g.latitude, e.area_id
    FROM grid g JOIN cl_edges e
      ON (e.y1 > g.latitude) <> (e.y2 > g.latitude)
     AND g.longitude < e.x1 + (g.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
), cl_m AS (
    SELECT h.longitude, h.latitude, a.* FROM cl_hits h JOIN marine_areas a USING (area_id)
), cl_eco AS (
    SELECT longitude, latitude, Ecosystem_Area AS Ecosystem, Ecosystem_Subarea AS Ecosystem_sub FROM cl_m
    WHERE Ecosystem_Area IS NOT NULL
), cl_rep AS (
    SELECT longitude, latitude, NMFS_REP_AREA AS nmfsarea FROM cl_m WHERE NMFS_REP_AREA IS NOT NULL
), cl_stat AS (
    SELECT longitude, latitude, STAT_AREA AS stat_area, WATERS_COD AS statefed FROM cl_m
    WHERE STAT_AREA IS NOT NULL
), cl_res AS (
    SELECT longitude, latitude, BSIERP_Region_Name AS bsierp_name, BSIERP_ID AS bsierp_id FROM cl_m
    WHERE BSIERP_Region_Name IS NOT NULL
), cl_pts AS (
    SELECT longitude, latitude FROM cl_eco UNION SELECT longitude, latitude FROM cl_rep
    UNION SELECT longitude, latitude FROM cl_stat UNION SELECT longitude, latitude FROM cl_res
), cl_boxed AS (
    SELECT longitude, latitude,
      CASE WHEN longitude < 0 AND longitude BETWEEN -180 AND -129 AND latitude BETWEEN 47.5 AND 69 THEN 'west'
           WHEN longitude > 0 AND longitude BETWEEN 166 AND 180 AND latitude BETWEEN 46 AND 61 THEN 'east' END AS box
    FROM cl_pts
), cl_ij AS (
    SELECT longitude, latitude, box,
           CASE box WHEN 'west' THEN (longitude + 180) / 0.1 ELSE (longitude - 166) / 0.1 END AS gx,
           CASE box WHEN 'west' THEN (latitude - 47.5) / 0.1 ELSE (latitude - 46) / 0.1 END AS gy
    FROM cl_boxed WHERE box IS NOT NULL
), cl_ij2 AS (
    SELECT *, CAST(least(floor(gx), CASE box WHEN 'west' THEN 509 ELSE 139 END) AS INTEGER) AS i0,
              CAST(least(floor(gy), CASE box WHEN 'west' THEN 214 ELSE 149 END) AS INTEGER) AS j0
    FROM cl_ij
), cl_depth AS (
    SELECT longitude, latitude,
           round_even((1 - (gx - i0)) * (1 - (gy - j0)) * a.z + (gx - i0) * (1 - (gy - j0)) * b.z
                      + (1 - (gx - i0)) * (gy - j0) * c.z + (gx - i0) * (gy - j0) * d.z, 0) AS depth
    FROM cl_ij2
    LEFT JOIN bathymetry a ON a.box = cl_ij2.box AND a.i = i0 AND a.j = j0
    LEFT JOIN bathymetry b ON b.box = cl_ij2.box AND b.i = i0 + 1 AND b.j = j0
    LEFT JOIN bathymetry c ON c.box = cl_ij2.box AND c.i = i0 AND c.j = j0 + 1
    LEFT JOIN bathymetry d ON d.box = cl_ij2.box AND d.i = i0 + 1 AND d.j = j0 + 1
), chl_lookup AS (
    SELECT p.longitude, p.latitude, e.Ecosystem, e.Ecosystem_sub, r.nmfsarea, s.stat_area, s.statefed,
           q.bsierp_name, q.bsierp_id, d.depth
    FROM cl_pts p
    LEFT JOIN cl_eco e USING (longitude, latitude)
    LEFT JOIN cl_rep r USING (longitude, latitude)
    LEFT JOIN cl_stat s USING (longitude, latitude)
    LEFT JOIN cl_res q USING (longitude, latitude)
    LEFT JOIN cl_depth d USING (longitude, latitude)
)
