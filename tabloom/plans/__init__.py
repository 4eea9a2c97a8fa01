"""The jobs: each takes a Spark session and the folder holding the tables and returns a DataFrame.

The `*_sql` modules beside them hold reference SQL (DuckDB) stating what the deterministic jobs
return, used by the tests.
"""
