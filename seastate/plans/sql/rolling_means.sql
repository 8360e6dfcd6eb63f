-- Centred 3-, 5- and 7-row rolling means, null at the ends or over a null.
WITH clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region,
           CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
)
SELECT esr_region, read_date, meansst,
  CASE WHEN count(*) OVER w3 = 3 AND count(meansst) OVER w3 = 3 THEN avg(meansst) OVER w3 END AS meansst3,
  CASE WHEN count(*) OVER w5 = 5 AND count(meansst) OVER w5 = 5 THEN avg(meansst) OVER w5 END AS meansst5,
  CASE WHEN count(*) OVER w7 = 7 AND count(meansst) OVER w7 = 7 THEN avg(meansst) OVER w7 END AS meansst7
FROM clean
WINDOW w3 AS (PARTITION BY esr_region ORDER BY read_date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
       w5 AS (PARTITION BY esr_region ORDER BY read_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
       w7 AS (PARTITION BY esr_region ORDER BY read_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
