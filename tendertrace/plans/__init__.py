"""Predefined procurement queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a catalogue directory containing the source tables, ``saved_log`` and ``listed_ids``, as text
or Parquet. Queries that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have an equivalent in ``sql/<query>.sql``.
"""
