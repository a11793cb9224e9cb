"""Runnable jobs, which connect the landed tables to the operators and to the outputs.

Every job takes a session and the folder of the input tables, and returns its result. Jobs that write
tables, topics or checkpoints put them in `out_dir`, or in shared scratch space if none is given.
Beside each module, a `_sql` module states the same results in DuckDB SQL, for the tests.
"""
