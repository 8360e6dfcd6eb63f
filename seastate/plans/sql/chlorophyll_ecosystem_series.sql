WITH {{chl_merge}},
d AS (
    SELECT DISTINCT Ecosystem, Ecosystem_sub, longitude, latitude, date, chlorophyll FROM merged
    WHERE Ecosystem IS NOT NULL AND date IS NOT NULL
)
SELECT Ecosystem, Ecosystem_sub, date, avg(chlorophyll) AS mean_chl, count(chlorophyll) AS pixels
FROM d GROUP BY Ecosystem, Ecosystem_sub, date
