-- Daily subregion table: latest-fetched valid record per subregion and day.
fd_pages AS (
    SELECT page_id, timezone('UTC', fetched_at) AS fetched_at,
           from_json(body, '[{"READ_DATE":"VARCHAR","MEANSST":"VARCHAR","ECOSYSTEM_SUB":"VARCHAR"}]') AS recs
    FROM sst_feed_pages
), fd_flat AS (
    SELECT page_id, fetched_at, unnest(range(1, len(recs) + 1)) AS position, unnest(recs) AS r FROM fd_pages
), fd_recs AS (
    SELECT page_id, CAST(position AS INTEGER) AS position, fetched_at,
           timezone('UTC', TRY_CAST(r.READ_DATE AS TIMESTAMPTZ)) AS read_ts,
           TRY_CAST(r.MEANSST AS DOUBLE) AS meansst, r.ECOSYSTEM_SUB AS ecosystem_sub
    FROM fd_flat
), feed_daily AS (
    SELECT ecosystem_sub, CAST(read_ts AS DATE) AS date, meansst, page_id, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY ecosystem_sub, CAST(read_ts AS DATE)
                                     ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
        FROM fd_recs WHERE read_ts IS NOT NULL AND ecosystem_sub IS NOT NULL) WHERE rn = 1
)
