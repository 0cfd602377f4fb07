"""Sales warehouse queries, built from the operators.

Queries take ``(spark, data_dir)``, where ``data_dir`` contains the tables defined in ``schemas``.
Queries that write output also take a ``warehouse_dir``, which defaults to a new temporary directory.
"""
