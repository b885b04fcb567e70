"""qualstar: data-quality cleaning and star-schema loading on Spark DataFrames.

Subpackages:
  functions  column expressions (text, numbers, dates, vocabularies)
  operators  DataFrame operators (dedup, numbering, imputation, quantiles,
             profiling, grouped checks, constraints)
  sources    input tables, CSV export and the Parquet warehouse
  plans      the four jobs: shop star, store star, data quality, incremental load
  streaming  the incremental load driven by Structured Streaming
"""
