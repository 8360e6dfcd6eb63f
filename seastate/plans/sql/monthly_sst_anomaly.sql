-- Monthly mean SST per regional series against the 1986-2015 mean of the
-- same calendar month (finite monthly means only).
WITH {{hw_area_input}},
months AS (
    SELECT esr_region, CAST(year(read_date) AS INTEGER) AS year, CAST(month(read_date) AS INTEGER) AS month,
           avg(meansst) AS mean_sst, count(meansst) AS days
    FROM hw_clean GROUP BY ALL
), base AS (
    SELECT esr_region, month, avg(mean_sst) AS baseline_sst, count(*) AS baseline_years
    FROM months
    WHERE year BETWEEN 1986 AND 2015 AND mean_sst IS NOT NULL AND NOT isnan(mean_sst)
    GROUP BY esr_region, month
)
SELECT m.esr_region, m.year, m.month, m.mean_sst, m.days, b.baseline_sst,
       CAST(coalesce(b.baseline_years, 0) AS BIGINT) AS baseline_years,
       m.mean_sst - b.baseline_sst AS anomaly
FROM months m LEFT JOIN base b ON b.esr_region IS NOT DISTINCT FROM m.esr_region AND b.month = m.month
