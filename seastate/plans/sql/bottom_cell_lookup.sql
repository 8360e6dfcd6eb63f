WITH {{cell_lookup}}
SELECT * FROM lookup
