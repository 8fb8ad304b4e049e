"""shelfstats: grocery shelf-price and ZIP demographics analytics on Spark.

The package turns landed product and store search responses, a store list,
geocoder answers, a refresh ledger, a census export and ZIP boundaries into
a ZIP-by-category dataset of prices, keywords and demographics, and then
summarises that dataset statistically.  Every operator is a function from
DataFrames (or Columns) to a DataFrame (or Column) built from Spark's own
expressions, so Catalyst plans and distributes all of the work.

Subpackages:

* ``functions`` - Column-to-Column helpers (id padding, price coercion, size
  parsing, keyword tokens, date parsing, ...).
* ``sources``   - declared schemas, table readers, flatteners for nested
  responses, CSV export and table writers.
* ``operators`` - cleaning, rollups, keywords, census, stores, ledger, search
  planning, statistics, data quality and trend operators.
* ``plans``     - named jobs that read the raw tables from a folder and
  compose operators end to end.
* ``streaming`` - Structured Streaming and incremental versions of ingest,
  deduplication, the fetch ledger, store discovery and product statistics.
"""

__version__ = "0.1.0"
