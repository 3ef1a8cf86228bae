"""A Parquet table that is updated incrementally in place."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presstally.operators.reshape import literal_rows
from presstally.sinks.outputs import Outputs
from presstally.storage import exists, touch

# Takes existing table rows and returns their replacements.
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RollingTable:
    """A single-writer table that applies each update step exactly once, even after a failure.

    A step has two phases: write the changed partitions to a staging directory, then copy them
    into the table. A marker file is written after each phase. A failure during staging leaves the
    table unchanged; a failure during publishing is recovered from the staging directory.

    Until the first step completes, reads return `seed`, or an empty DataFrame if there is none.
    """

    outputs: Outputs
    name: str
    schema: StructType
    partition: str | None = None
    seed: DataFrame | None = None

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions present in `touched_by`.

        Pruning applies only after the table has been written.
        """
        if not self._reached(0, "done"):
            empty_df = literal_rows(self.outputs.spark, [], self.schema)
            return empty_df if self.seed is None else self.seed
        df = self.outputs.read_table(self.name, self.schema)
        if touched_by is None or self.partition is None:
            return df
        partition_values = [
            value for (value,) in touched_by.select(self.partition).distinct().collect()
        ]
        key = F.col(self.partition)
        return df.filter(
            key.isin(partition_values)
            | (key.isNull() & F.lit(None in partition_values))
        )

    def next_step(self) -> int:
        """Publish any staged but unfinished step and return the next step number."""
        step = next(i for i in count() if not self._reached(i, "done"))
        if not self._reached(step, "staged"):
            return step
        self._publish(step)
        return step + 1

    def apply(
        self, step: int, transform: Transform, touched_by: DataFrame | None = None
    ) -> None:
        """Apply `transform` to `read(touched_by)` and write it back, unless `step` is already done.

        Steps are numbered consecutively from 0. The transform must not leave a partition empty.
        """
        if self._reached(step, "done"):
            return
        if self._reached(step, "staged"):
            self._publish(step)
            return
        updated_df = transform(self.read(touched_by)).to(self.schema)
        if step == 0:
            self.outputs.save_table(self.name, updated_df, self._partitions)
            self._mark(step, "done")
        else:
            updated_df.write.mode("overwrite").parquet(self._state("staging"))
            self._mark(step, "staged")
            self._publish(step)

    def _publish(self, step: int) -> None:
        staged_df = self.outputs.spark.read.schema(self.schema).parquet(
            self._state("staging")
        )
        self.outputs.replace_partitions(self.name, staged_df, self._partitions)
        self._mark(step, "done")

    @property
    def _partitions(self) -> list[str]:
        return [self.partition] if self.partition else []

    def _state(self, subpath: str) -> str:
        return f"{self.outputs.state_path(self.name)}/{subpath}"

    def _reached(self, step: int, status: str) -> bool:
        return exists(self.outputs.spark, self._state(f"steps/{step}.{status}"))

    def _mark(self, step: int, status: str) -> None:
        touch(self.outputs.spark, self._state(f"steps/{step}.{status}"))
