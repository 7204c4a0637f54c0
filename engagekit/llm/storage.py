"""Arrow functions over frames, and intermediate tables in the shared folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from engagekit.session import ship_package, stored

__all__ = ["map_arrow", "stored"]


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor.

    A task gives back the memory that Arrow holds for reuse: its process lives on for other tasks.
    """
    def released(batches):
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(released, schema)
