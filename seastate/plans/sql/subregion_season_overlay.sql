-- Bering Sea subregion season lines and the 1986-2015 mean curve.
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
), cur AS (SELECT max(year(date)) AS current FROM daily),
days AS (
    SELECT ecosystem_sub, date, meansst, year(date) AS year,
           CAST(year(date) + CASE WHEN month(date) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
           make_date(CASE WHEN month(date) = 12 THEN 1999 ELSE 2000 END, month(date), day(date)) AS overlay_date
    FROM daily WHERE ecosystem_sub IN ('Northern Bering Sea', 'Southeastern Bering Sea')
), lines AS (
    SELECT ecosystem_sub,
           CASE WHEN season_year < current - 1 THEN 'older' WHEN season_year = current - 1 THEN 'last'
                WHEN season_year = current THEN 'current' END AS series,
           season_year, overlay_date, meansst
    FROM days, cur
)
SELECT * FROM lines WHERE series IS NOT NULL
UNION ALL
SELECT ecosystem_sub, 'mean', CAST(NULL AS INTEGER), overlay_date, avg(meansst)
FROM days WHERE year BETWEEN 1986 AND 2015 GROUP BY ecosystem_sub, overlay_date
