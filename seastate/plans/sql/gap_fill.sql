-- Every subregion crossed with every day between the overall first and last day.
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
), daily AS (
    SELECT ecosystem_sub, CAST(read_ts AS DATE) AS date, meansst, page_id, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY ecosystem_sub, CAST(read_ts AS DATE)
                                     ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
        FROM recs WHERE read_ts IS NOT NULL AND ecosystem_sub IS NOT NULL) WHERE rn = 1
), b AS (SELECT min(date) AS d0, max(date) AS d1 FROM daily),
subs AS (SELECT DISTINCT ecosystem_sub FROM daily),
axis AS (SELECT ecosystem_sub, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM subs, b)
SELECT a.ecosystem_sub, a.date, d.meansst, d.ecosystem_sub IS NOT NULL AS present
FROM axis a LEFT JOIN daily d USING (ecosystem_sub, date)
