"""vitrine: data-quality profiling and pricing analytics for marketplace extracts, on Spark.

Packages:
  functions  -- column expressions: strict parsing, exact rounding, bands, text
  operators  -- generic DataFrame operators: profiling, shares, quantiles, outliers, ranking, sampling, stats
  sources    -- the raw layer, CSV loading and the raw/staging/marts layers
  plans      -- the reports, bound to the nine marketplace tables
  streaming  -- incremental file ingest and continuously maintained rollups
  jobs       -- one entry point per report, taking (spark, folder of raw tables)
"""
