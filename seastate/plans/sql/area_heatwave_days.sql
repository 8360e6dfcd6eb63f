WITH {{hw_area_input}},
{{hw_core}},
inside AS (
    SELECT d.region, d.t, EXISTS (SELECT 1 FROM events e WHERE e.region = d.region AND d.t BETWEEN e.date_start AND e.date_end) AS in_event
    FROM hw_days d
), per_season AS (
    SELECT region, CAST(year(t) + CASE WHEN month(t) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
           count(*) FILTER (WHERE in_event) AS heatwave_days
    FROM inside GROUP BY ALL
), starts AS (
    SELECT region, CAST(year(date_start) + CASE WHEN month(date_start) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
           count(*) AS events
    FROM events GROUP BY ALL
)
SELECT p.region AS esr_region, p.season_year, coalesce(s.events, 0) AS events, p.heatwave_days
FROM per_season p LEFT JOIN starts s USING (region, season_year)
