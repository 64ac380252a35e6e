"""Shared helpers of the corpus operators: table access, stored intermediates, vocabulary files."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from custodia.session import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Several later steps can then use it without computing it again, and an
    executor that is lost takes nothing with it.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their bytes of equal weight together."""
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), np.uint8)
    return planes.reshape(8, -1).T.copy().view(np.uint64).ravel()


_REMEMBERED: dict[str, dict] = {}


def remembered(name: str, make: Callable[[], dict]) -> dict:
    """What tasks of one kind share as long as their Python worker runs nothing else."""
    if name not in _REMEMBERED:
        forget()
        _REMEMBERED[name] = make()
    return _REMEMBERED[name]


def forget() -> None:
    """Free what tasks of another kind left in this Python worker; tasks that need much memory call it first."""
    _REMEMBERED.clear()
