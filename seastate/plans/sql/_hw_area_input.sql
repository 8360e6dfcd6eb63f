-- Heatwave input: every regional and statistical-area series of the clean daily table.
hw_clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region, CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
), hw_daily AS (
    SELECT esr_region AS region, read_date AS date, meansst AS temp FROM hw_clean
)
