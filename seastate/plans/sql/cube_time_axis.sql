-- Distinct hindcast time steps in ascending order with their UTC dates.
SELECT CAST(row_number() OVER (ORDER BY ocean_time) AS INTEGER) AS date_index, ocean_time,
       DATE '1900-01-01' + CAST(floor(ocean_time / 86400) AS INTEGER) AS date
FROM (SELECT DISTINCT ocean_time FROM bottom_temp_cube WHERE run = 'hindcast')
