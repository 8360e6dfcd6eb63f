-- Current (max supplied) year, previous year and latest date.
WITH clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region,
           CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
)
SELECT CAST(max(year) AS INTEGER) AS current_year, CAST(max(year) - 1 AS INTEGER) AS last_year, max(read_date) AS max_date FROM clean
