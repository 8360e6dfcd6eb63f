WITH {{hw_feed_input}},
m AS (SELECT max(temp) AS m FROM hw_daily)
SELECT '2020 Northern Bering Sea Heatwaves' AS region, DATE '2019-12-05' AS t, m AS temp FROM m
UNION ALL
SELECT '2020 Southeastern Bering Sea Heatwaves', DATE '2019-12-05', 0.95 * m FROM m
