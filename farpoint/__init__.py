"""farpoint: anomaly scoring of card transactions on Spark.

Transactions are scaled, projected on their leading principal components,
clustered with k-means and scored by the squared distance to their own
cluster centre.  The package also lands and parses raw delimited records,
keeps the scored rows in a keyed table, serves ranked and known-fraud
reports, runs the same scoring on a stream, and offers distributed
operators for profiling features and choosing the number of clusters.

Layout:
  functions/  column expressions (parsing, distances, typing)
  sources/    readers and writers (landing zone, CSV, keyed table, reports)
  operators/  DataFrame -> DataFrame building blocks (scaling, PCA, k-means, ...)
  streaming/  Structured Streaming jobs
  plans/      end-to-end jobs that read named tables from a folder
"""

__version__ = "0.1.0"
