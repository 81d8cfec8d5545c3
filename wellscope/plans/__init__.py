"""Ready-made jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the stored tables (``production_history``,
``wells``, ``operators``) and the raw inputs (``native_uploads``,
``export_files``, ``export_records``, ``questions``, ``analysis_runs``) as
Parquet. The jobs are thin compositions of ``wellscope.operators``.
"""
