-- Bounding box of all vertices of the two Bering Sea subarea polygons.
WITH v AS (
    SELECT unnest(flatten(rings)) AS p FROM marine_areas
    WHERE Ecosystem_Subarea IN ('Northern Bering Sea', 'Southeastern Bering Sea')
)
SELECT min(p.x) AS minlon, max(p.x) AS maxlon, min(p.y) AS minlat, max(p.y) AS maxlat FROM v
