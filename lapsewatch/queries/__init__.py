"""Built-in queries over a data directory containing one ``<table>.parquet`` per table.

Each query is a function of ``(spark, data_dir)``. Where the result can be expressed in plain SQL,
an adjacent ``..._SQL`` constant holds the DuckDB reference query, and the tests compare the two.
"""
