"""Complete jobs.  Each takes ``(spark, data_dir)``, reads the input tables it needs
from ``data_dir`` and returns its result as a DataFrame.  Jobs whose result can be
stated in plain SQL carry that statement as a module constant named ``<JOB>_SQL``
(DuckDB dialect, input tables registered as views under their own names); the tests
compare the two.
"""
