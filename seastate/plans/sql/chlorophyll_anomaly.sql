-- 8-day chlorophyll per ecosystem subarea against the 2003-2012 mean of
-- the same composite (day of year of the composite start).
WITH {{chl_merge}},
d AS (
    SELECT DISTINCT Ecosystem, Ecosystem_sub, longitude, latitude, date, chlorophyll FROM merged
    WHERE Ecosystem IS NOT NULL AND date IS NOT NULL
), series AS (
    SELECT Ecosystem, Ecosystem_sub, date, CAST(dayofyear(date) AS INTEGER) AS composite,
           avg(chlorophyll) AS mean_chl
    FROM d GROUP BY Ecosystem, Ecosystem_sub, date
), base AS (
    SELECT Ecosystem, Ecosystem_sub, composite, avg(mean_chl) AS baseline_chl, count(*) AS baseline_years
    FROM series
    WHERE year(date) BETWEEN 2003 AND 2012 AND mean_chl IS NOT NULL AND NOT isnan(mean_chl)
    GROUP BY Ecosystem, Ecosystem_sub, composite
)
SELECT s.Ecosystem, s.Ecosystem_sub, s.date, s.composite, s.mean_chl, b.baseline_chl,
       CAST(coalesce(b.baseline_years, 0) AS BIGINT) AS baseline_years,
       s.mean_chl - b.baseline_chl AS anomaly,
       CASE WHEN b.baseline_chl > 0 THEN s.mean_chl / b.baseline_chl END AS ratio
FROM series s LEFT JOIN base b
  ON b.Ecosystem = s.Ecosystem AND b.Ecosystem_sub IS NOT DISTINCT FROM s.Ecosystem_sub AND b.composite = s.composite
