WITH {{chl_merge}}
SELECT Ecosystem, year, longitude, latitude, date, chlorophyll, Ecosystem_sub, nmfsarea, stat_area, statefed,
       bsierp_name, bsierp_id, depth
FROM merged WHERE Ecosystem IN ('Aleutian Islands', 'Eastern Bering Sea', 'Gulf of Alaska')
