WITH {{hw_feed_input}},
{{hw_core}}
SELECT c.region, c.t, c.temp, c.seas, c.thresh, c.thresh_2x, c.thresh_3x, c.thresh_4x, c.category, e.event_no
FROM cats c LEFT JOIN events e ON e.region = c.region AND c.t BETWEEN e.date_start AND e.date_end
WHERE c.t BETWEEN DATE '2019-12-01' AND DATE '2020-11-30'
