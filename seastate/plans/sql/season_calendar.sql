-- Season year, overlay date and season day under the December and September rules.
WITH clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region,
           CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
)
SELECT esr_region, read_date,
       CAST(year(read_date) + CASE WHEN month(read_date) >= 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year_dec,
       make_date(CASE WHEN month(read_date) >= 12 THEN 1999 ELSE 2000 END, month(read_date), day(read_date)) AS overlay_dec,
       CAST(make_date(CASE WHEN month(read_date) >= 12 THEN 1999 ELSE 2000 END, month(read_date), day(read_date)) - DATE '1999-12-01' + 1 AS INTEGER) AS season_day_dec,
       CAST(year(read_date) + CASE WHEN month(read_date) >= 9 THEN 1 ELSE 0 END AS INTEGER) AS season_year_sep,
       make_date(CASE WHEN month(read_date) >= 9 THEN 1999 ELSE 2000 END, month(read_date), day(read_date)) AS overlay_sep,
       CAST(make_date(CASE WHEN month(read_date) >= 9 THEN 1999 ELSE 2000 END, month(read_date), day(read_date)) - DATE '1999-09-01' + 1 AS INTEGER) AS season_day_sep
FROM clean
