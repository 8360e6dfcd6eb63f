-- Seasonal (December-November) mean SST per regional series, and the
-- least-squares trend per decade over seasons with at least 300 valued days.
WITH {{hw_area_input}},
seasons AS (
    SELECT esr_region, CAST(year(read_date) + CASE WHEN month(read_date) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
           avg(meansst) AS mean_sst, count(meansst) AS days
    FROM hw_clean GROUP BY ALL
)
SELECT esr_region, season_year, mean_sst, days,
       regr_slope(CASE WHEN days >= 300 THEN mean_sst END,
                  CASE WHEN days >= 300 THEN CAST(season_year AS DOUBLE) END) OVER (PARTITION BY esr_region) * 10
           AS trend_per_decade
FROM seasons
