WITH {{bottom_clip}}
SELECT * FROM clip
