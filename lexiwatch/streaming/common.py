"""Stream plumbing shared by the streaming jobs.

Sources are Parquet folders (or single files) read with ``readStream``; sinks
are ``foreachBatch`` writers that put each micro-batch's output under
``batch_id=<id>``. A batch whose folder already holds ``_SUCCESS`` is skipped,
so a batch replayed after a failure or restart produces no duplicates, and a
partial attempt of the same batch (no ``_SUCCESS``) is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiwatch.session import path_exists
from lexiwatch.sources.tables import table_path


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A streaming source path in any store: folders as they are; a single file as a one-file glob."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """Read a table as a stream with the schema of its batch form."""
    path = path or table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def batch_writer(out_dir: str, fn: Callable[[DataFrame, int], dict], partitions: dict[str, str] | None = None):
    """``foreachBatch`` function writing each named output of ``fn`` per batch, idempotently.

    An output is a DataFrame, or a function that derives it from the first output as written.
    ``partitions`` names the column by which an output is split into folders.

    The batch is computed once and read to its end even if all outputs exist already, since
    its state is only saved when every partition has been read.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.persist()
        df.count()
        outputs = fn(df, batch_id)
        name, out = next(iter(outputs.items()))
        first = spark.read.schema(out.schema)  # without rows, an output split into folders has no file to tell its schema
        first_path = f"{out_dir}/{name}/batch_id={batch_id}"
        for name, out in outputs.items():
            target = f"{out_dir}/{name}/batch_id={batch_id}"
            if not path_exists(spark, f"{target}/_SUCCESS"):
                if callable(out):
                    out = out(first.parquet(first_path))
                out.write.mode("overwrite").parquet(target, partitionBy=(partitions or {}).get(name))
        df.unpersist()

    return write


def run_until_caught_up(stream_writer, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; restarts resume from ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All batch outputs of one sink, with ``batch_id`` as a column."""
    return spark.read.parquet(f"{out_dir}/{name}")


def latest_per_key(df: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """The row of the newest version for each key (an update log folded into a table)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(version))
    return df.withColumn("__v", F.row_number().over(w)).where(F.col("__v") == 1).drop("__v")
