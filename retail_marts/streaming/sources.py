"""Raw tables as streams of arriving Parquet files, and the run/resume helpers.

A raw table ``raw_x`` arrives as files under ``<location>/raw_x.parquet``, a
folder that receives new files, or a single file (read as a one-file stream).
The declared raw schema is always given, never inferred. Progress lives in
checkpoint folders, so a stopped query restarted on the same folders resumes
from the last committed batch: nothing is read twice and nothing is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retail_marts.schemas import RAW_SCHEMAS
from retail_marts.sources.raw import raw_table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def raw_stream(spark: SparkSession, location: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of one raw table, with its declared schema."""
    path = raw_table_path(location, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a query that saves progress in ``checkpoint``.

    ``once`` processes everything available now (in as many batches as the
    source limits allow) and stops; otherwise the query keeps running with the
    given processing-time trigger.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_folder(root: str, batch_id: int) -> str:
    """The folder a micro-batch writes its result to; a replayed batch overwrites it."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"
