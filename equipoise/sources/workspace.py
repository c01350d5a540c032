"""Default output location for runs that don't specify a target."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from equipoise.plans.staging import get_shared_dir
from equipoise.sources.catalog import create_namespace


class Workspace:
    """A unique subdirectory of the cluster's shared directory, with a namespace for tables stored there."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.name = f"equipoise_{uuid.uuid4().hex}"
        self.folder = f"{get_shared_dir(spark)}/{self.name}"

    @cached_property
    def namespace(self) -> str:
        create_namespace(self.spark, self.name, self.path("tables"))
        return self.name

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"
