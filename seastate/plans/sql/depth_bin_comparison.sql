WITH {{bottom_clip}},
bins AS (
    SELECT date, Ecosystem_sub || CASE WHEN depth < -50 THEN ' (51-200m)' ELSE ' (0-50m)' END AS eco2, temp
    FROM clip WHERE depth BETWEEN -200 AND 0
), bt AS (
    SELECT date, eco2, CASE WHEN count(temp) = count(*) THEN avg(temp) END AS meanbt FROM bins GROUP BY date, eco2
), r AS (
    SELECT eco2, DATE '1970-01-01' + CAST(floor(epoch(READ_DATE) / 86400) AS INTEGER) AS date, READ_DATE, SST
    FROM sst_depth_bins
), sst AS (
    SELECT eco2, date, SST AS sst FROM (
        SELECT *, row_number() OVER (PARTITION BY eco2, date ORDER BY READ_DATE DESC, SST DESC NULLS LAST) AS rn FROM r)
    WHERE rn = 1
)
SELECT bt.date, bt.eco2, bt.meanbt, sst.sst, sst.sst - bt.meanbt AS diff
FROM bt JOIN sst USING (date, eco2)
