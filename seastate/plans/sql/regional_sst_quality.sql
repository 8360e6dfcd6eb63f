-- Per region: rows, repeats, unparseable dates, null values and missing days.
WITH rows_ AS (
    SELECT *, CASE WHEN regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) END AS parsed
    FROM sst_region_daily
), d AS (
    SELECT READ_DATE, JULIAN, ESR_REGION, YEAR, MEANSST, parsed, count(*) AS copies
    FROM rows_ GROUP BY ALL
)
SELECT ESR_REGION AS esr_region,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
       CAST(coalesce(sum(copies) FILTER (WHERE parsed IS NULL), 0) AS BIGINT) AS bad_dates,
       CAST(count(*) FILTER (WHERE parsed IS NOT NULL AND MEANSST IS NULL) AS BIGINT) AS null_values,
       min(parsed) AS first_date,
       max(parsed) AS last_date,
       CAST(CASE WHEN min(parsed) IS NOT NULL
            THEN (max(parsed) - min(parsed)) + 1 - count(*) FILTER (WHERE parsed IS NOT NULL) END AS BIGINT) AS missing_days
FROM d GROUP BY ESR_REGION
