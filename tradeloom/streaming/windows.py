"""Responses per class in windows of fetch time, counted as fetch results land.

Lateness is judged by the greatest fetch time of earlier micro-batches. The rows of open windows are the only state: each
micro-batch writes those that stay open, with the greatest fetch time, as a new state folder, and emits the windows that
have closed. A micro-batch repeated after a stop starts from the same earlier state and replaces its own output. Only the
last two state folders are ever read; older ones can be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.responses import response_class
from tradeloom.functions.runs import timestamp_literal
from tradeloom.schemas import column_names, struct
from tradeloom.session import cut_lineage
from tradeloom.streaming.jobs import fetch_stream, start_query

WINDOWS = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, class STRING, responses BIGINT"
_OPEN = "request_id BIGINT, attempt BIGINT, fetched_at TIMESTAMP_NTZ, class STRING, greatest TIMESTAMP_NTZ"


class ResponseWindows:
    """Windows of ``window_minutes``, aligned to the hour. A row is late if it is more than ``lateness_minutes`` older
    than the greatest fetch time of earlier micro-batches; a window closes once its end is that far behind."""

    def __init__(self, spark: SparkSession, path: str, window_minutes: int = 10, lateness_minutes: int = 60):
        if 60 % window_minutes:
            raise ValueError("window_minutes must divide an hour")
        self.spark, self.path = spark, path.rstrip("/")
        self.length = F.make_interval(mins=F.lit(window_minutes))
        self.lateness = F.make_interval(mins=F.lit(lateness_minutes))
        minute = (F.floor(F.minute("fetched_at") / window_minutes) * window_minutes).cast("int")
        self.start = F.date_trunc("hour", "fetched_at") + F.make_interval(mins=minute)

    def _folders(self, kind: str):
        """The file system, and each complete batch's folder of one kind."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
        return fs, {int(f.getName().split("=")[1]): f for f in folders if fs.exists(f.suffix("/_SUCCESS"))}

    def _state(self, before: int | None = None) -> DataFrame:
        """What the last micro-batch (before ``before``) left open. Its greatest fetch time is on every row; a row
        without a request carries it alone."""
        batches = [b for b in self._folders("open")[1] if before is None or b < before]
        if not batches:
            return self.spark.createDataFrame([], _OPEN)
        return self.spark.read.schema(_OPEN).parquet(f"{self.path}/open/batch_id={max(batches)}")

    def _emit(self, rows: DataFrame, batch_id: int) -> None:
        counts = rows.groupBy(self.start.alias("window_start"), "class").agg(F.count("*").alias("responses"))
        out = counts.withColumn("window_end", F.col("window_start") + self.length).select(*column_names(WINDOWS))
        out.write.mode("overwrite").parquet(f"{self.path}/closed/batch_id={batch_id}")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Count one micro-batch: emit the windows it closes and keep the rows of those still open."""
        state = self._state(before=batch_id)
        seen = state.agg(F.max("greatest")).first()[0]
        rows = batch.select("request_id", "attempt", "fetched_at", response_class().alias("class"))
        earlier = F.lit(None).cast("timestamp_ntz") if seen is None else timestamp_literal(seen)
        rows = rows.filter(earlier.isNull() | (F.col("fetched_at") >= earlier - self.lateness))
        greatest = F.greatest(earlier, F.max("fetched_at")).alias("greatest")
        moment = batch.agg(greatest)
        counted = rows.unionByName(state.filter("request_id IS NOT NULL").drop("greatest")).dropDuplicates(["request_id", "attempt"])
        dated = cut_lineage(counted.join(F.broadcast(moment), F.lit(True)))
        closed = self.start + self.length <= F.col("greatest") - self.lateness
        self._emit(dated.filter(closed), batch_id)
        alone = moment.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct(_OPEN).fields[:-1]], "greatest")
        dated.filter(~closed).unionByName(alone).write.mode("overwrite").parquet(f"{self.path}/open/batch_id={batch_id}")

    def finish(self) -> None:
        """Close all open windows at the end of the input."""
        batches = self._folders("open")[1]
        if batches:
            self._emit(self._state().filter("request_id IS NOT NULL"), max(batches) + 1)

    def closed(self) -> DataFrame:
        """All windows emitted so far."""
        return self.spark.read.schema(WINDOWS).option("recursiveFileLookup", True).parquet(f"{self.path}/closed")


def response_windows_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, trigger=None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count landed responses in windows under ``table``; :class:`ResponseWindows` reads and finishes them."""
    windows = ResponseWindows(spark, table)
    return start_query(fetch_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(windows.take), checkpoint, trigger)
