"""seastate: ocean-temperature analytics as Spark DataFrame jobs.

The package turns landed ocean data (regional SST series, service pages,
model cubes, polygons, bathymetry and satellite chlorophyll) into the
tables behind season overlays, marine-heatwave reports, bottom-versus-
surface temperature metrics and per-ecosystem chlorophyll series.

Layout:
    functions/  column expressions (dates, seasons, geography, aggregates)
    sources/    table readers with explicit schemas, and sinks
    operators/  reusable relational building blocks (spatial, heatwave, cube)
    plans/      the jobs, one function per query, taking (spark, data_dir)
    streaming/  Structured Streaming versions of the ingest jobs
"""
