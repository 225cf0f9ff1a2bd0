"""End-to-end jobs. Each job reads the raw tables of a data folder, runs the
operators, writes its outputs (below ``out_dir``, or a fresh folder under the
session's shared checkpoint folder) and returns the result as a DataFrame.

Some modules also hold DuckDB SQL stating what a job returns; the tests run
that SQL over the same Parquet tables and compare.
"""
