"""Whole queries and jobs composed from the operators.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame over
the tables in ``data_dir``; job runners additionally take an output folder and
write their results, quarantines and side outputs there.
"""
