"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of parquet tables named as in
``rivulet.sources.tables.RAW_TABLES``. The jobs only wire tables into the
plans of ``rivulet.plans``; the logic lives there.
"""
