"""Entry points that read tables, run the operators and write the results.

A job's `source` is a DataFrame or a table name. Side outputs are written alongside the target,
using the target name plus a suffix.
"""
