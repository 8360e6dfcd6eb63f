-- Baseline mean per region and December-rule overlay day, years 2003-2012.
WITH clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region,
           CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
)
SELECT esr_region,
       make_date(CASE WHEN month(read_date) = 12 THEN 1999 ELSE 2000 END, month(read_date), day(read_date)) AS overlay_date,
       avg(meansst) AS baseline_mean, count(meansst) AS values
FROM clean WHERE year BETWEEN 2003 AND 2012 GROUP BY ALL
