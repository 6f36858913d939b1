"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from martforge.session import shared_dir

#: Maps the ASCII letters A to Z to lower case and leaves every other byte alone.
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: The same, and every ASCII character that is neither a letter nor a digit becomes a space.
LETTERS_AND_DIGITS = bytes(
    ASCII_LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``id`` and ``text`` (null becomes empty), whatever else ``docs`` holds."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of all texts: what the number of partitions of a shuffle follows."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0


def parts(amount: int, per_part: int) -> int:
    return max(1, math.ceil(amount / per_part))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage: what follows survives the loss of any executor and never runs
    the work before it twice.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the cluster's shared folder, for small tables."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def columns(**types: str | DataType) -> StructType:
    """A schema from names and types."""
    schema = StructType()
    for name, kind in types.items():
        schema.add(name, DataType.fromDDL(kind) if isinstance(kind, str) else kind)
    return schema


def map_arrow(df: DataFrame, schema: StructType, step: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    """``mapInArrow`` for steps that yield ``{column: values}``; types come from ``schema``."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in step(batches):
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v, f.type) for f in arrow for v in [values[f.name]]],
                schema=arrow)

    return df.mapInArrow(run, schema)
