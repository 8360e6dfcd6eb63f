WITH {{hw_feed_input}},
{{hw_core}}
SELECT region, doy, seas, thresh FROM clim
