WITH {{feed_daily}},
hw_daily AS (SELECT ecosystem_sub AS region, date, meansst AS temp FROM feed_daily),
{{hw_core}},
last AS (SELECT region, max(date) AS last_date FROM hw_daily WHERE temp IS NOT NULL GROUP BY region),
regions AS (SELECT DISTINCT region FROM hw_daily)
SELECT r.region, l.last_date, c.temp, c.category, e.event_no, e.date_start AS event_start,
       CAST(datediff('day', e.date_start, l.last_date) + 1 AS INTEGER) AS event_days
FROM regions r LEFT JOIN last l USING (region)
LEFT JOIN cats c ON c.region = r.region AND c.t = l.last_date
LEFT JOIN events e ON e.region = r.region AND l.last_date BETWEEN e.date_start AND e.date_end
