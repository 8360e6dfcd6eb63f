WITH {{cell_lookup}},
axis AS (
    SELECT CAST(row_number() OVER (ORDER BY ocean_time) AS INTEGER) AS date_index, ocean_time,
           DATE '1900-01-01' + CAST(floor(ocean_time / 86400) AS INTEGER) AS date
    FROM (SELECT DISTINCT ocean_time FROM bottom_temp_cube WHERE run = 'hindcast')
), s AS (
    SELECT date_index AS start_index, ocean_time AS start_time FROM axis
    WHERE date >= DATE '1985-01-01' ORDER BY date_index LIMIT 1
), r AS (
    SELECT min(xi_rho) AS min_xi, max(xi_rho) AS max_xi, min(eta_rho) AS min_eta, max(eta_rho) AS max_eta FROM lookup
)
SELECT r.*, s.start_index, s.start_time FROM r LEFT JOIN s ON true
