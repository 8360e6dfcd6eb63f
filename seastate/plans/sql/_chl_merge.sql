{{chl_lookup}},
-- Distinct cube rows (NaN as null), dated; every lookup row completed for every year.
cm_rows AS (
    SELECT longitude, latitude, time, CASE WHEN isnan(chlorophyll) THEN NULL ELSE chlorophyll END AS chlorophyll
    FROM (SELECT DISTINCT source_file, longitude, latitude, time, chlorophyll FROM chlorophyll_cube)
), cm_dated AS (
    SELECT longitude, latitude, CAST(make_timestamp(time * 1000000) AS DATE) AS date, chlorophyll FROM cm_rows
), cm_years AS (
    SELECT CAST(unnest(range(min(year(date)), max(year(date)) + 1)) AS INTEGER) AS year FROM cm_dated
), merged AS (
    SELECT y.year, l.longitude, l.latitude, c.date, c.chlorophyll, l.Ecosystem, l.Ecosystem_sub, l.nmfsarea,
           l.stat_area, l.statefed, l.bsierp_name, l.bsierp_id, l.depth
    FROM chl_lookup l CROSS JOIN cm_years y
    LEFT JOIN cm_dated c ON c.longitude = l.longitude AND c.latitude = l.latitude AND year(c.date) = y.year
)
