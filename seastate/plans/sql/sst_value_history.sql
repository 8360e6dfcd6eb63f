-- Runs of equal successive values per subregion and day, in order of the fetches.
WITH {{feed_daily}},
fetched AS (
    SELECT ecosystem_sub, CAST(read_ts AS DATE) AS date, fetched_at, meansst FROM fd_recs
    WHERE read_ts IS NOT NULL AND ecosystem_sub IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ecosystem_sub, CAST(read_ts AS DATE), fetched_at ORDER BY page_id DESC, position DESC) = 1
), begun AS (
    SELECT * FROM fetched
    WINDOW w AS (PARTITION BY ecosystem_sub, date ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR meansst IS DISTINCT FROM lag(meansst) OVER w
)
SELECT ecosystem_sub, date, CAST(row_number() OVER w AS INTEGER) AS version, meansst, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM begun WINDOW w AS (PARTITION BY ecosystem_sub, date ORDER BY fetched_at)
