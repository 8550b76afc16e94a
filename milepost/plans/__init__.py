"""Traffic analytics as DataFrame plans.

Each module provides DataFrame transformations, followed by predefined queries that take
``(spark, data_dir)`` and apply them to a directory of tables with the default settings.
"""
