"""Idempotent, restartable loading of delivered files into a partitioned store.

A *file* is the set of rows sharing one value of a file column (for the accident data, the
``report_year`` of the yearly file a row came in).  Each file is written on its own with dynamic
partition overwrite into partitions that include the file column, so writing a file again
replaces exactly its own rows.  After a file is written, an empty marker
``<store>/_loaded/<file column>=<value>`` records it; a rerun skips marked files, and a file that
was cut short before its marker is simply written again.  Folders starting with ``_`` are
ignored by Parquet readers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources import storage


def _marker(store: str, file_col: str, value) -> str:
    return f"{store.rstrip('/')}/_loaded/{file_col}={value}"


def loaded_files(spark, store: str, file_col: str) -> set[str]:
    """Values of the file column whose load completed."""
    fs, jpath = storage.hadoop_fs(spark, f"{store.rstrip('/')}/_loaded")
    if not fs.exists(jpath):
        return set()
    prefix = f"{file_col}="
    return {st.getPath().getName()[len(prefix):] for st in fs.listStatus(jpath)
            if st.getPath().getName().startswith(prefix)}


def load_files(source: DataFrame, file_col: str, store: str, partition_by: Sequence[str],
               files: Iterable | None = None) -> list:
    """Write each file of ``source`` (distinct ``file_col`` values, or only ``files``) into
    ``store``, partitioned by ``partition_by`` then ``file_col``.  Returns the files written now."""
    spark = source.sparkSession
    wanted = sorted(r[0] for r in source.select(file_col).distinct().collect()) if files is None else sorted(files)
    done = loaded_files(spark, store, file_col)
    written = []
    for value in wanted:
        if str(value) in done:
            continue
        (source.where(F.col(file_col) == F.lit(value)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, file_col).parquet(store))
        fs, jpath = storage.hadoop_fs(spark, _marker(store, file_col, value))
        fs.create(jpath, True).close()
        written.append(value)
    return written
