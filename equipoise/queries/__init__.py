"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a fresh `Workspace`. Each module has a companion `<module>_sql` with
equivalent DuckDB SQL where possible, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from equipoise.queries import cohorts, matching, models, scores, streams

Query = Callable[[SparkSession, str], DataFrame]
