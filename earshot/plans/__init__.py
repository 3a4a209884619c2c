"""End-to-end jobs: each public function takes ``(spark, data_dir)``, reads the
listening tables from ``data_dir`` and returns a DataFrame.  Beside the jobs
whose result is fixed sits their reference SQL (DuckDB over the same tables),
used by the tests."""
