-- Per heatwave event: highest category reached and days per category.
WITH {{hw_feed_input}},
{{hw_core}},
ev_days AS (
    SELECT e.region, e.event_no, c.t, c.category
    FROM events e JOIN cats c ON c.region = e.region AND c.t BETWEEN e.date_start AND e.date_end
), ranked AS (
    SELECT *, CASE category WHEN 'Moderate' THEN 1 WHEN 'Strong' THEN 2 WHEN 'Severe' THEN 3
                            WHEN 'Extreme' THEN 4 END AS rnk
    FROM ev_days
)
SELECT region, event_no, min(t) AS date_start, max(t) AS date_end,
       CASE max(rnk) WHEN 1 THEN 'Moderate' WHEN 2 THEN 'Strong' WHEN 3 THEN 'Severe' WHEN 4 THEN 'Extreme' END
           AS peak_category,
       count(*) FILTER (WHERE category = 'Moderate') AS moderate_days,
       count(*) FILTER (WHERE category = 'Strong') AS strong_days,
       count(*) FILTER (WHERE category = 'Severe') AS severe_days,
       count(*) FILTER (WHERE category = 'Extreme') AS extreme_days
FROM ranked GROUP BY region, event_no
