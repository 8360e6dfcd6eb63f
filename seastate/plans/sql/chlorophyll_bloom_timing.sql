-- Yearly chlorophyll peak per ecosystem subarea: peak mean, its date, the
-- first composite at half the peak or above, and composites with a mean.
WITH {{chl_merge}},
d AS (
    SELECT DISTINCT Ecosystem, Ecosystem_sub, longitude, latitude, date, chlorophyll FROM merged
    WHERE Ecosystem IS NOT NULL AND date IS NOT NULL
), series AS (
    SELECT Ecosystem, Ecosystem_sub, date, avg(chlorophyll) AS mean_chl FROM d GROUP BY Ecosystem, Ecosystem_sub, date
), s AS (
    SELECT *, CAST(year(date) AS INTEGER) AS year,
           max(mean_chl) OVER (PARTITION BY Ecosystem, Ecosystem_sub, year(date)) AS peak_chl
    FROM series WHERE mean_chl IS NOT NULL
)
SELECT Ecosystem, Ecosystem_sub, year, max(peak_chl) AS peak_chl,
       min(date) FILTER (WHERE mean_chl = peak_chl) AS peak_date,
       min(date) FILTER (WHERE mean_chl >= peak_chl * 0.5) AS onset_date,
       count(*) AS composites
FROM s GROUP BY Ecosystem, Ecosystem_sub, year
