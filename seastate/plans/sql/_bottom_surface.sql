{{bottom_clip}},
{{feed_daily}},
-- Weekly bottom means paired with same-day surface values, with September seasons.
pairs AS (
    SELECT w.date, w.Ecosystem_sub, w.meanbt, f.meansst
    FROM weekly w JOIN feed_daily f ON f.ecosystem_sub = w.Ecosystem_sub AND f.date = w.date
    WHERE f.ecosystem_sub IN ('Northern Bering Sea', 'Southeastern Bering Sea')
      AND f.date BETWEEN DATE '1985-01-01' AND DATE '2021-12-31'
), season_days AS (
    SELECT date, Ecosystem_sub, meanbt, meansst, meansst - meanbt AS diff,
           CAST(dayofyear(date) AS INTEGER) AS doy, CAST(year(date) AS INTEGER) AS year,
           CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
           make_date(CASE WHEN month(date) >= 9 THEN 1999 ELSE 2000 END, month(date), day(date)) AS newdate,
           CAST(year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END AS INTEGER) AS year2,
           CAST(datediff('day', DATE '1999-09-01',
                make_date(CASE WHEN month(date) >= 9 THEN 1999 ELSE 2000 END, month(date), day(date))) + 1 AS INTEGER) AS doy2
    FROM pairs
    WHERE year(date) + CASE WHEN month(date) >= 9 THEN 1 ELSE 0 END >= 1986
)
