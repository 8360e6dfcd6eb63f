WITH {{hw_feed_input}},
{{hw_core}}
SELECT * FROM cats
