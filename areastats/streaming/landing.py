"""Streaming upsert of fetched estimates into the landed current-cell table.

Fetch files are read as a stream; each micro-batch is merged into the landed
table keyed on ``(survey, year, geoid, variable)`` with latest-fetch-wins, so
rows arriving late (older than the fetch already held) change nothing.

State lives in the landed table itself rather than in a streaming state
store, so it does not grow in executor memory with the number of keys.
Progress is tracked by the stream's checkpoint alone; a micro-batch replayed
after a failure, or all of them under a new checkpoint, changes nothing
because the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastats import schemas
from areastats.operators.cells import CELL_COLUMNS
from areastats.operators.merge import merge_batch
from areastats.session import new_work_folder
from areastats.sources import tables


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a table stored either as a
    folder of part files or as a single file (then its folder is watched for
    files of that name)."""
    files = spark.read.parquet(path).inputFiles()
    normalized = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(normalized.split("://")[-1]):
        folder, name = normalized.rsplit("/", 1)
        return folder, name
    return path, None


def start_landing(spark: SparkSession, source: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True,
                  query_name: str | None = None, name_filter: str | None = None):
    """Start the landing stream from ``source`` (a folder of Parquet fetch
    files, optionally only those matching ``name_filter``) into ``target``;
    returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.ESTIMATES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    fetches = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, target)

    writer = (fetches.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def stream_estimate_landing(spark: SparkSession, root: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Land the estimates folder as a stream until every available file is
    processed, then return the landed table.  ``target`` and ``checkpoint``
    default to new folders under the session's shared folder; pass the same
    ones again to resume after a stop."""
    work = None
    if target is None or checkpoint is None:
        work = new_work_folder(spark, "stream-landing")
    target = target or f"{work}/landed"
    checkpoint = checkpoint or f"{work}/checkpoint"
    folder, name = stream_source(spark, tables.table_path(root, "acs_estimates"))
    query = start_landing(spark, folder, target, checkpoint, name_filter=name)
    query.awaitTermination()
    return spark.read.schema(schemas.ESTIMATES).parquet(target).select(*CELL_COLUMNS)
