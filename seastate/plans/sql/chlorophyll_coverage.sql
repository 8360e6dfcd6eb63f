WITH {{chl_grid}},
r AS (
    SELECT CAST(make_timestamp(time * 1000000) AS DATE) AS date, hemisphere, longitude, latitude,
           chlorophyll IS NULL OR isnan(chlorophyll) AS missing
    FROM (SELECT *, CASE WHEN longitude < 0 THEN 'neg' WHEN longitude > 0 THEN 'pos' END AS hemisphere FROM chlorophyll_cube)
    WHERE hemisphere IS NOT NULL
), g AS (SELECT hemisphere, count(*) AS grid_points FROM grid GROUP BY hemisphere),
c AS (
    SELECT date, hemisphere, count(*) AS rows,
           count(DISTINCT (longitude, latitude)) FILTER (WHERE NOT missing) AS pixels,
           count(*) FILTER (WHERE missing) AS missing
    FROM r GROUP BY date, hemisphere
)
SELECT c.date, c.hemisphere, c.rows, c.pixels, c.missing, g.grid_points, c.pixels / g.grid_points AS share
FROM c JOIN g USING (hemisphere)
