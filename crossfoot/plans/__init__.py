"""Job entry points. Each takes a SparkSession and the warehouse directory, and returns its result as a DataFrame.

Jobs that write also take an ``output_dir``. Jobs that ingest delivered files read them from the ``share_files`` table,
or from the directory given by ``share_dir``. Each module has a companion ``*_sql`` module with equivalent
DuckDB reference queries; the tests compare their results.
"""
