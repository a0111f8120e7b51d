"""Batch jobs. Each takes a session and the folder of raw tables, and returns its result as a DataFrame.

A job that stores datasets puts them in named subfolders of ``output_dir``, by default a new shared folder.
``sql/`` states the same results in DuckDB SQL, as an independent check.
"""
