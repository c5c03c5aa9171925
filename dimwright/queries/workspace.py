"""Input and output tables for a single example run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dimwright.plans.dimension import adopt, name_dimension
from dimwright.sources.scratch import scratch_folder
from dimwright.sources.tables import overwrite_partitions, read_table
from dimwright.specs import PARTITION


class Workspace:
    """Resolves input tables in a given folder and output tables in a new scratch folder on shared storage."""

    def __init__(self, spark: SparkSession, input_folder: str) -> None:
        self._spark = spark
        self._input_folder = input_folder

    @cached_property
    def _output_folder(self) -> str:
        return scratch_folder(self._spark, "workspace").path

    def input(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self._input_folder}/{table}.parquet"

    def output(self, table: str) -> str:
        """Return the path for an output table."""
        return f"{self._output_folder}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read an input table."""
        return read_table(self._spark, self.input(table))

    def named(self, table: str) -> str:
        """Register an input table as a temporary view and return the view name."""
        view_name = f"dimwright_{table}"
        self.read(table).createOrReplaceTempView(view_name)
        return view_name

    def dimension_copy(self, dimension: str, table: str | None = None) -> str:
        """Create a dimension table seeded from the input dimension, or from ``table``, and return its path."""
        table = table or f"{dimension}_dim"
        adopt(
            self._spark,
            dimension,
            src_table=self.input(table),
            dst_folder=self.output(table),
        )
        return self.output(table)

    @contextmanager
    def named_dimension_copy(self, dimension: str) -> Iterator[str]:
        """Like :meth:`dimension_copy`, but yield the name of a catalog view that is dropped on exit."""
        view_name = f"dimwright_{dimension}_dim_{uuid.uuid4().hex}"
        name_dimension(
            self._spark, folder=self.dimension_copy(dimension), name=view_name
        )
        try:
            yield view_name
        finally:
            self._spark.sql(f"DROP VIEW {view_name}")

    def stage_copy(self) -> str:
        """Create a partitioned copy of the input staging table and return its path."""
        overwrite_partitions(
            self.read("accounts_stage"), self.output("accounts_stage"), PARTITION
        )
        return self.output("accounts_stage")
