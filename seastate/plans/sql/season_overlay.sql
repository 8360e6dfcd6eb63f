-- Older / last / current season lines and the 2003-2012 mean curve for NBS and EBS.
WITH clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region,
           CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
), cur AS (SELECT max(year) AS current FROM clean),
days AS (
    SELECT esr_region, read_date, meansst, year,
           CAST(year(read_date) + CASE WHEN month(read_date) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
           make_date(CASE WHEN month(read_date) = 12 THEN 1999 ELSE 2000 END, month(read_date), day(read_date)) AS overlay_date
    FROM clean WHERE esr_region IN ('NBS', 'EBS')
), lines AS (
    SELECT esr_region,
           CASE WHEN season_year < current - 1 THEN 'older' WHEN season_year = current - 1 THEN 'last'
                WHEN season_year = current THEN 'current' END AS series,
           season_year, overlay_date, meansst
    FROM days, cur
), mean AS (
    SELECT esr_region, 'mean' AS series, CAST(NULL AS INTEGER) AS season_year, overlay_date, avg(meansst) AS meansst
    FROM days WHERE year BETWEEN 2003 AND 2012 GROUP BY esr_region, overlay_date
), both_ AS (
    SELECT * FROM lines WHERE series IS NOT NULL UNION ALL SELECT * FROM mean
)
SELECT esr_region,
       CASE esr_region WHEN 'EBS' THEN 'Eastern Bering Sea Shelf' WHEN 'NBS' THEN 'Northern Bering Sea Shelf'
            WHEN 'EGOA' THEN 'Eastern Gulf of Alaska' WHEN 'WGOA' THEN 'Western Gulf of Alaska'
            WHEN 'CGOA' THEN 'Central Gulf of Alaska' END AS label,
       series, season_year, overlay_date, meansst
FROM both_
