"""Per-micro-batch run accounting of streaming queries, kept as a table.

A listener records one row per progress report in the layout of the
progress table: rows read, rows written (counted with ``observe`` on the
rows handed to the sink), late rows dropped, watermark and durations. Input
and output rows are kept apart: a count of emitted windows is not a count of
events. The rows are tiny per-batch metadata and are written as a table once
the run ends.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
from collections import namedtuple
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from eventide.schemas import PROGRESS_SCHEMA
from eventide.sources.tables import literal_rows

OUTPUT_METRIC = "sink_rows"

# One progress report, in the layout of the progress table.
Report = namedtuple("Report", PROGRESS_SCHEMA.names)


def observe_output(df: DataFrame) -> DataFrame:
    """Count the rows handed to the sink in each micro-batch."""
    return df.observe(OUTPUT_METRIC, F.count(F.lit(1)).alias("rows"))


def _instant(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed.astimezone(dt.timezone.utc)


def _watermark(event_time: dict) -> dt.datetime:
    mark = _instant(event_time.get("watermark")) if event_time else None
    return mark or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class ProgressRecorder(StreamingQueryListener):
    """Collects the progress reports of the queries it is told to follow."""

    def __init__(self) -> None:
        self._rows: dict[str, list[tuple]] = {}
        self._done: dict[str, threading.Event] = {}
        self._latest: dict[str, int] = {}  # by run, the last batch reported
        self._lock = threading.Lock()
        self._news = threading.Condition(self._lock)
        self._starting = 0

    @contextmanager
    def following(self):
        """Follow every query that starts inside the ``with`` block, from its first report on."""
        with self._lock:
            self._starting += 1
        try:
            yield
        finally:
            with self._lock:
                self._starting -= 1

    def onQueryStarted(self, event) -> None:
        # Delivered before the query's start() returns, so no report comes earlier.
        with self._lock:
            if self._starting:
                self._rows.setdefault(str(event.id), [])
                self._done[str(event.id)] = threading.Event()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        qid = str(p.id)
        with self._lock:
            if qid not in self._rows:
                return
        observed = p.observedMetrics.get(OUTPUT_METRIC) if p.observedMetrics else None
        written = observed["rows"] if observed is not None else p.sink.numOutputRows
        states = p.stateOperators or []
        durations = p.durationMs or {}
        with self._lock:
            first_of_run = str(p.runId) not in self._latest
        row = Report(
            qid,
            str(p.runId),
            p.name,
            int(p.batchId),
            _instant(p.timestamp),
            int(p.numInputRows),
            None if first_of_run else float(p.inputRowsPerSecond),
            float(p.processedRowsPerSecond),
            int(durations.get("triggerExecution", 0)),
            int(durations["addBatch"]) if "addBatch" in durations else None,
            _watermark(p.eventTime),
            _instant(p.eventTime.get("max")) if p.eventTime else None,
            int(sum(s.numRowsTotal for s in states)),
            int(sum(s.numRowsDroppedByWatermark for s in states)),
            int(written),
            json.dumps([json.loads(s.json) for s in p.sources]),
        )
        with self._news:
            self._rows[qid].append(row)
            self._latest[str(p.runId)] = int(p.batchId)
            self._news.notify_all()

    def onQueryTerminated(self, event) -> None:
        with self._lock:
            done = self._done.get(str(event.id))
        if done is not None:
            done.set()

    def wait(self, query_id: str, timeout: float = 60.0) -> list[tuple]:
        """The reports of a finished query, once its end has been delivered.

        Raises ``TimeoutError`` if that takes too long, as reports could be missing.
        """
        if not self._done[query_id].wait(timeout):
            raise TimeoutError(f"the end of query {query_id} was not reported within {timeout} s")
        return self.drain(query_id)

    def catch_up(self, query, timeout: float = 60.0) -> list[tuple]:
        """Take the reports of a running query up to the latest batch it has finished.

        Reports arrive a moment after their batch; ``TimeoutError`` is raised if that takes too long.
        """
        last, run = query.lastProgress, str(query.runId)
        with self._news:
            if last and not self._news.wait_for(lambda: self._latest.get(run, -1) >= last.batchId, timeout):
                raise TimeoutError(f"batch {last.batchId} of query {query.id} was not reported within {timeout} s")
        return self.drain(str(query.id))

    def drain(self, query_id: str) -> list[tuple]:
        """Take the reports collected so far; a long-running query's audit is
        appended in pieces this way instead of growing in driver memory."""
        with self._lock:
            rows = self._rows.get(query_id, [])
            self._rows[query_id] = []
            return rows


_RECORDERS: WeakKeyDictionary[SparkSession, ProgressRecorder] = WeakKeyDictionary()


def recorder(spark: SparkSession) -> ProgressRecorder:
    """The session's progress recorder, registered once per session."""
    if spark not in _RECORDERS:
        rec = ProgressRecorder()
        spark.streams.addListener(rec)
        _RECORDERS[spark] = rec
    return _RECORDERS[spark]


def write_audit(spark: SparkSession, rows: list[tuple], path: str) -> None:
    """Append per-batch audit rows (small metadata, one row per micro-batch) to the audit folder."""
    if rows:
        literal_rows(spark, rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def flush_audit(spark: SparkSession, query, path: str) -> None:
    """Append the reports a running query produced since the last flush."""
    write_audit(spark, recorder(spark).drain(str(query.id)), path)


def audit_totals(audit: DataFrame) -> DataFrame:
    """One row: input_rows, output_rows and micro_batches of the recorded runs."""
    return audit.agg(
        F.coalesce(F.sum("num_input_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col("sink_output_rows") >= 0, F.col("sink_output_rows"))), F.lit(0))
        .cast("bigint")
        .alias("output_rows"),
        F.count(F.lit(1)).alias("micro_batches"),
    )
