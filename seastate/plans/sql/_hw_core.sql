-- Climatology, gap-filled series, categories and events from hw_daily(region, date, temp).
hw_idx AS (
    SELECT region, date, temp,
           CAST(CASE WHEN NOT ((year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0)
                      AND dayofyear(date) >= 60 THEN dayofyear(date) + 1 ELSE dayofyear(date) END AS INTEGER) AS idx
    FROM hw_daily
), hw_pool AS (
    SELECT b.region, d.doy, b.temp
    FROM hw_idx b, (SELECT CAST(unnest(range(1, 367)) AS INTEGER) AS doy) d
    WHERE b.date BETWEEN DATE '1985-12-01' AND DATE '2015-11-30' AND b.temp IS NOT NULL
      AND least(abs(b.idx - d.doy), 366 - abs(b.idx - d.doy)) <= 5
), hw_raw AS (
    SELECT region, doy, CAST(avg(CAST(temp AS DECIMAL(38, 18))) AS DOUBLE) AS seas_raw, quantile_cont(temp, 0.9) AS thresh_raw FROM hw_pool GROUP BY region, doy
), clim AS (
    SELECT r.region, d.doy, CAST(avg(CAST(r.seas_raw AS DECIMAL(38, 18))) AS DOUBLE) AS seas,
           CAST(avg(CAST(r.thresh_raw AS DECIMAL(38, 18))) AS DOUBLE) AS thresh
    FROM hw_raw r, (SELECT CAST(unnest(range(1, 367)) AS INTEGER) AS doy) d
    WHERE least(abs(r.doy - d.doy), 366 - abs(r.doy - d.doy)) <= 15
    GROUP BY r.region, d.doy
), hw_bounds AS (
    SELECT region, min(date) AS d0, max(date) AS d1 FROM hw_daily GROUP BY region
), hw_axis AS (
    SELECT region, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS t FROM hw_bounds
), hw_days AS (
    SELECT a.region, a.t, d.temp, c.seas, c.thresh
    FROM hw_axis a LEFT JOIN hw_daily d ON d.region = a.region AND d.date = a.t
    LEFT JOIN clim c ON c.region = a.region AND c.doy = CAST(
        CASE WHEN NOT ((year(a.t) % 4 = 0 AND year(a.t) % 100 <> 0) OR year(a.t) % 400 = 0)
              AND dayofyear(a.t) >= 60 THEN dayofyear(a.t) + 1 ELSE dayofyear(a.t) END AS INTEGER)
), cats AS (
    SELECT region, t, temp, seas, thresh, thresh - seas AS diff,
           thresh + (thresh - seas) AS thresh_2x, thresh + 2 * (thresh - seas) AS thresh_3x,
           thresh + 3 * (thresh - seas) AS thresh_4x, CAST(year(t) AS INTEGER) AS year,
           CASE WHEN temp IS NULL THEN NULL
                WHEN temp > thresh + 3 * (thresh - seas) THEN 'Extreme'
                WHEN temp > thresh + 2 * (thresh - seas) THEN 'Severe'
                WHEN temp > thresh + (thresh - seas) THEN 'Strong'
                WHEN temp > thresh THEN 'Moderate' ELSE 'none' END AS category
    FROM hw_days
), hw_hot AS (
    SELECT region, t, t - CAST(row_number() OVER (PARTITION BY region ORDER BY t) AS INTEGER) AS island
    FROM hw_days WHERE temp > thresh
), hw_runs AS (
    SELECT region, min(t) AS s, max(t) AS e FROM hw_hot GROUP BY region, island HAVING count(*) >= 5
), hw_gaps AS (
    SELECT region, s, e,
           CASE WHEN lag(e) OVER (PARTITION BY region ORDER BY s) IS NULL
                  OR datediff('day', lag(e) OVER (PARTITION BY region ORDER BY s), s) - 1 > 2 THEN 1 ELSE 0 END AS opens
    FROM hw_runs
), hw_groups AS (
    SELECT region, s, e, sum(opens) OVER (PARTITION BY region ORDER BY s ROWS UNBOUNDED PRECEDING) AS grp FROM hw_gaps
), hw_merged AS (
    SELECT region, min(s) AS date_start, max(e) AS date_end FROM hw_groups GROUP BY region, grp
), events AS (
    SELECT m.region, CAST(row_number() OVER (PARTITION BY m.region ORDER BY m.date_start) AS INTEGER) AS event_no,
           m.date_start, m.date_end, CAST(datediff('day', m.date_start, m.date_end) + 1 AS INTEGER) AS duration,
           (SELECT max(d.temp - d.seas) FROM hw_days d WHERE d.region = m.region AND d.t BETWEEN m.date_start AND m.date_end) AS intensity_max,
           (SELECT avg(d.temp - d.seas) FROM hw_days d WHERE d.region = m.region AND d.t BETWEEN m.date_start AND m.date_end) AS intensity_mean
    FROM hw_merged m
)
