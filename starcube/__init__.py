"""starcube: star-schema loading and OLAP summaries on Apache Spark.

The library turns a wide, flat table of country-level health indicators into
a star schema (deduplicated dimensions with dense surrogate keys and a fact
table), checks it, and stores ROLLUP / CUBE / GROUPING SETS summaries with
exact decimal averages.  Every step is a DataFrame transformation, so the
work is planned by Catalyst and runs distributed on the executors.

Sub-packages:

* ``functions``  - column expressions: bands, recodes, CSV field parsing,
  exact means, name normalisation.
* ``operators``  - DataFrame operators: dense keys, dimensions, fact lookups,
  grouping-set aggregation, data-quality checks, profiling, models.
* ``sources``    - readers and writers: tables, CSV, raw extract lines,
  the versioned warehouse store.
* ``plans``      - the ready-made warehouse models, summaries and jobs.
* ``streaming``  - Structured Streaming jobs over arriving extract lines and
  staged rows.
"""

__version__ = "0.1.0"
