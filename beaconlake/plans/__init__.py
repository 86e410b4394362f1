"""Entry points that run each job and report on a directory of input tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables use the warehouse
under ``root`` or, if it is omitted, a new warehouse in the shared scratch directory.
"""
