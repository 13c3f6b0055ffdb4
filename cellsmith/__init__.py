"""cellsmith: profile, type and rank messy open-data tables with Spark.

Every operator takes DataFrames and returns lazy DataFrames built from
built-in Spark SQL expressions, so the work is planned by Catalyst and runs
distributed.  The sub-packages are:

* ``sources``   -- readers: raw line tables into quoted records, column
  extracts, label tables, catalog listings, and the file readers and writers.
* ``functions`` -- column expressions: value-type rules, semantic patterns,
  keyword tokens, year parsing, white-space stripping.
* ``operators`` -- DataFrame-to-DataFrame building blocks: cells and value
  counts, column profiles and statistics, semantic typing, ranking,
  approximate sketches, edit-distance and cosine matching.
* ``plans``     -- complete jobs over a folder of tables, one function per
  report, each taking ``(spark, folder)``.
* ``streaming`` -- Structured Streaming versions of the jobs that must keep
  up with arriving data.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
