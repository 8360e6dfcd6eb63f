-- Daily SST minus the 2003-2012 baseline mean of its overlay day.
WITH clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region,
           CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
), days AS (
    SELECT esr_region, read_date, meansst,
           CAST(year(read_date) + CASE WHEN month(read_date) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
           make_date(CASE WHEN month(read_date) = 12 THEN 1999 ELSE 2000 END, month(read_date), day(read_date)) AS overlay_date,
           year
    FROM clean
), base AS (
    SELECT esr_region, overlay_date, avg(meansst) AS baseline_mean FROM days
    WHERE year BETWEEN 2003 AND 2012 GROUP BY ALL
)
SELECT d.esr_region, d.read_date, d.season_year, d.overlay_date, d.meansst, b.baseline_mean,
       d.meansst - b.baseline_mean AS anomaly
FROM days d LEFT JOIN base b USING (esr_region, overlay_date)
