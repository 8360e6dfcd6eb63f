WITH {{bottom_clip}}
SELECT * FROM weekly
