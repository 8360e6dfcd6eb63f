{{feed_daily}},
-- Heatwave input: the two Bering Sea subregions of the service feed.
hw_daily AS (
    SELECT ecosystem_sub AS region, date, meansst AS temp FROM feed_daily
    WHERE ecosystem_sub IN ('Northern Bering Sea', 'Southeastern Bering Sea')
)
