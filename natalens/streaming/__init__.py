"""Streaming jobs. Each processes the files that arrived since its last run and returns its output table.

Certificates can arrive years late and none may be dropped, so no job uses a watermark. Low-cardinality keys are
kept in Spark's state store; when the keys grow with the data, the output table holds the state. Rerun a job with
the same ``output_dir`` to resume it. ``sql/`` defines the final results in DuckDB SQL as an independent check.
"""
