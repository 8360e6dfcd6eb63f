-- One row per depth-bin label and UTC day: latest READ_DATE, then larger SST, nulls last.
WITH r AS (
    SELECT eco2, DATE '1970-01-01' + CAST(floor(epoch(READ_DATE) / 86400) AS INTEGER) AS date, READ_DATE, SST
    FROM sst_depth_bins
), w AS (
    SELECT *, row_number() OVER (PARTITION BY eco2, date ORDER BY READ_DATE DESC, SST DESC NULLS LAST) AS rn FROM r
)
SELECT eco2, date,
       CASE WHEN regexp_full_match(eco2, '(.*) \((0-50m|51-200m)\)') THEN regexp_extract(eco2, '^(.*) \((0-50m|51-200m)\)$', 1) END AS ecosystem_sub,
       CASE WHEN regexp_full_match(eco2, '(.*) \((0-50m|51-200m)\)') THEN regexp_extract(eco2, '^(.*) \((0-50m|51-200m)\)$', 2) END AS depth_bin,
       SST AS sst
FROM w WHERE rn = 1
