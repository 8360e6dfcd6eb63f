-- Full pixel grid per hemisphere: distinct longitudes times distinct latitudes.
cg_rows AS (
    SELECT longitude, latitude,
           CASE WHEN longitude < 0 THEN 'neg' WHEN longitude > 0 THEN 'pos' END AS hemisphere
    FROM chlorophyll_cube
), cg_lon AS (
    SELECT DISTINCT hemisphere, longitude FROM cg_rows WHERE hemisphere IS NOT NULL
), cg_lat AS (
    SELECT DISTINCT hemisphere, latitude FROM cg_rows WHERE hemisphere IS NOT NULL
), grid AS (
    SELECT o.hemisphere, o.longitude, a.latitude FROM cg_lon o JOIN cg_lat a USING (hemisphere)
)
