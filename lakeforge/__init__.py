"""lakeforge: data-lake loading, dimension merges and stream enrichment on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``,
``functions``), readers and writers (``sources``), table-level jobs that
read a folder of parquet tables (``plans``) and micro-batch stream runners
(``streaming``).  All heavy work is expressed with the DataFrame API so that
Catalyst prunes columns, pushes filters into the scans and plans the shuffles.
"""

__version__ = "0.1.0"
