-- Every record of every page, with its position and validity.
WITH pages AS (
    SELECT page_id, timezone('UTC', fetched_at) AS fetched_at,
           from_json(body, '[{"READ_DATE":"VARCHAR","MEANSST":"VARCHAR","ECOSYSTEM_SUB":"VARCHAR"}]') AS recs
    FROM sst_feed_pages
), flat AS (
    SELECT page_id, fetched_at, unnest(range(1, len(recs) + 1)) AS position, unnest(recs) AS r FROM pages
), recs AS (
    SELECT page_id, CAST(position AS INTEGER) AS position, fetched_at,
           timezone('UTC', TRY_CAST(r.READ_DATE AS TIMESTAMPTZ)) AS read_ts,
           TRY_CAST(r.MEANSST AS DOUBLE) AS meansst, r.ECOSYSTEM_SUB AS ecosystem_sub
    FROM flat
)
SELECT page_id, position, fetched_at, read_ts, CAST(read_ts AS DATE) AS date, meansst, ecosystem_sub,
       (read_ts IS NOT NULL AND ecosystem_sub IS NOT NULL) AS valid
FROM recs
