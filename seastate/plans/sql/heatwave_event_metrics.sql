-- Per heatwave event: peak day, intensities (cumulative, spread, relative
-- to the threshold) and onset / decline rates around the event's edges.
WITH {{hw_feed_input}},
{{hw_core}},
span AS (
    SELECT e.region, e.event_no, e.date_start, e.date_end, d.t, d.temp - d.seas AS anom, d.temp - d.thresh AS rel
    FROM events e JOIN hw_days d ON d.region = e.region AND d.t BETWEEN e.date_start - 1 AND e.date_end + 1
), m AS (
    SELECT region, event_no, date_start, date_end,
           max(anom) FILTER (WHERE t BETWEEN date_start AND date_end) AS intensity_max,
           avg(anom) FILTER (WHERE t BETWEEN date_start AND date_end) AS intensity_mean,
           stddev_samp(anom) FILTER (WHERE t BETWEEN date_start AND date_end) AS intensity_sd,
           sum(anom) FILTER (WHERE t BETWEEN date_start AND date_end) AS intensity_cumulative,
           max(rel) FILTER (WHERE t BETWEEN date_start AND date_end) AS intensity_max_relthresh,
           avg(rel) FILTER (WHERE t BETWEEN date_start AND date_end) AS intensity_mean_relthresh,
           max(anom) FILTER (WHERE t = date_start - 1) AS a_before,
           max(anom) FILTER (WHERE t = date_start) AS a_first,
           max(anom) FILTER (WHERE t = date_end) AS a_last,
           max(anom) FILTER (WHERE t = date_end + 1) AS a_after
    FROM span GROUP BY region, event_no, date_start, date_end
), p AS (
    SELECT m.*,
           (SELECT min(s.t) FROM span s
            WHERE s.region = m.region AND s.event_no = m.event_no
              AND s.t BETWEEN m.date_start AND m.date_end AND s.anom = m.intensity_max) AS date_peak
    FROM m
)
SELECT region, event_no, date_start, date_peak, date_end,
       CAST(datediff('day', date_start, date_end) + 1 AS INTEGER) AS duration,
       intensity_max, intensity_mean, intensity_sd, intensity_cumulative,
       intensity_max_relthresh, intensity_mean_relthresh,
       (intensity_max - (a_before + a_first) / 2) / (datediff('day', date_start, date_peak) + 0.5) AS rate_onset,
       (intensity_max - (a_last + a_after) / 2) / (datediff('day', date_peak, date_end) + 0.5) AS rate_decline
FROM p
