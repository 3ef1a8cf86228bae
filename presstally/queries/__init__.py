"""Entry points that run each report and job on a directory of tables: `query(spark, data_dir)`.

Amounts are returned as doubles. Queries that depend on the run configuration also take
`settings`. Queries that write data take `outputs`, which defaults to a new directory on the
session's shared storage. Each `*_sql` module holds the DuckDB reference SQL for the corresponding
query module, and the tests compare the results of the two.
"""
