"""Jobs of the library: one function per query, taking (spark, data_dir)."""
