-- Anomaly cells at 2020-06-15 09:00 UTC inside 50..70 N, -174.99..-141 E.
SELECT timezone('UTC', time) AS time, latitude, longitude, sstAnom
FROM sst_anomaly_grid
WHERE epoch(time) = epoch(TIMESTAMPTZ '2020-06-15 09:00:00+00')
  AND latitude BETWEEN 50.0 AND 70.0 AND longitude BETWEEN -174.99 AND -141.0
