WITH {{hw_feed_input}},
{{hw_core}}
SELECT region, CAST(year(t) + CASE WHEN month(t) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year, category,
       count(*) AS days
FROM cats WHERE category IS NOT NULL GROUP BY ALL
