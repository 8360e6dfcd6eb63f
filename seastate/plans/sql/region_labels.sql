-- Label, sort key and display position of each region code.
WITH clean AS (
    SELECT DISTINCT ESR_REGION AS esr_region,
           CAST(try_strptime(READ_DATE, '%m/%d/%Y') AS DATE) AS read_date,
           TRY_CAST(JULIAN AS DOUBLE) AS julian, YEAR AS year, MEANSST AS meansst
    FROM sst_region_daily
    WHERE regexp_full_match(READ_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(READ_DATE, '%m/%d/%Y') IS NOT NULL
), codes AS (
    SELECT DISTINCT esr_region FROM clean
), keyed AS (
    SELECT esr_region,
           CASE esr_region WHEN 'EBS' THEN 'Eastern Bering Sea Shelf' WHEN 'NBS' THEN 'Northern Bering Sea Shelf'
                WHEN 'EGOA' THEN 'Eastern Gulf of Alaska' WHEN 'WGOA' THEN 'Western Gulf of Alaska'
                WHEN 'CGOA' THEN 'Central Gulf of Alaska' END AS label,
           CASE esr_region WHEN 'NBS' THEN 1 WHEN 'EBS' THEN 2 WHEN 'EGOA' THEN 3 WHEN 'WGOA' THEN 4
                WHEN 'SEAK Inside' THEN 5 ELSE 6 END AS sort_key
    FROM codes
)
SELECT esr_region, label, CAST(sort_key AS INTEGER) AS sort_key,
       CAST(row_number() OVER (ORDER BY sort_key, esr_region COLLATE C) AS INTEGER) AS position
FROM keyed
