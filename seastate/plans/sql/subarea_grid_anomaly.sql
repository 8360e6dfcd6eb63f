-- Daily SST anomaly per ecosystem subarea from the grid cells whose
-- centres lie inside (brute-force even-odd ray cast against every edge).
WITH cells AS (
    SELECT DISTINCT latitude, longitude FROM sst_anomaly_grid
), eco AS (
    SELECT * FROM marine_areas WHERE Ecosystem_Area IS NOT NULL OR Ecosystem_Subarea IS NOT NULL
), rings AS (
    SELECT area_id, unnest(rings) AS ring FROM eco
), ks AS (
    SELECT area_id, ring, unnest(range(1, len(ring) + 1)) AS k FROM rings WHERE len(ring) >= 2
), edges AS (
    SELECT area_id, ring[k].x AS x1, ring[k].y AS y1, ring[k % len(ring) + 1].x AS x2, ring[k % len(ring) + 1].y AS y2
    FROM ks
), hits AS (
    SELECT c.latitude, c.longitude, e.area_id
    FROM cells c JOIN edges e
      ON (e.y1 > c.latitude) <> (e.y2 > c.latitude)
     AND c.longitude < e.x1 + (c.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
), members AS (
    SELECT DISTINCT h.latitude, h.longitude, a.Ecosystem_Area AS Ecosystem, a.Ecosystem_Subarea AS Ecosystem_sub
    FROM hits h JOIN eco a ON a.area_id = h.area_id
), g AS (
    SELECT DISTINCT time, latitude, longitude, sstAnom FROM sst_anomaly_grid
)
SELECT g.time, m.Ecosystem, m.Ecosystem_sub, count(*) AS cells, count(g.sstAnom) AS valued_cells,
       avg(g.sstAnom) AS mean_anom,
       sum(g.sstAnom * cos(radians(g.latitude)))
           / sum(CASE WHEN g.sstAnom IS NOT NULL THEN cos(radians(g.latitude)) END) AS weighted_anom,
       max(g.sstAnom) AS max_anom
FROM g JOIN members m ON m.latitude = g.latitude AND m.longitude = g.longitude
GROUP BY g.time, m.Ecosystem, m.Ecosystem_sub
