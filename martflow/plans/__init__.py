"""The jobs, each a function of ``(spark, input_dir)`` returning a DataFrame.

``input_dir`` is a folder holding the landed tables as ``<name>.parquet``: ``app_log``, ``db_bootstrap``,
``db_changes``, ``dim_rules``, ``fact_rules``, ``rule_changes`` and ``segment_words``.
"""
