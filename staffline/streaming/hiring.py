"""Applications, interviews and offers loaded from three streams that may run ahead of each other.

An interview can arrive before its application and an offer before its interview.  Every delivery of
the two feeds is first kept in a waiting room, a stored table.  Those that find their parent are
stored at once by the rules of the batch load.  When new parents are stored, the waiting rows are looked up
again, against these parents only.  A stored row never changes and each feed arrives in its own
order, so the first valid delivery of a parent wins, as it does in a batch load.

Every step can be repeated: what is stored already is skipped.  A start first looks up all waiting rows
once more, which completes whatever a stopped run left half done, and clears the room of those that
have found their parent.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffline.plans import loads
from staffline.plans.context import application_context, interview_context, match_to_context
from staffline.sources.feeds import FEED_SCHEMAS
from staffline.sources.warehouse import Warehouse
from staffline.streaming.applications import read_stream

Tables = Callable[[str], DataFrame]
#: Tables whose rows wait for a parent, with their feed, that parent, and the names it is matched by.
WAITING = {
    "interviews": ("interview_feed", "applications", application_context, "application_id"),
    "offers": ("offer_feed", "interviews", interview_context, "interview_id"),
}
STREAMED = ["applications", *WAITING]


class HiringLoad:
    """Adds batches of the three feeds to the stored tables of ``wh``; ``parents`` gives all other tables."""

    def __init__(self, wh: Warehouse, parents: Tables, load_date: dt.date):
        self.wh, self.parents, self.load_date = wh, parents, load_date
        self.one_at_a_time = threading.Lock()
        for table in STREAMED:
            wh.create(table, loads.SPECS[table].schema())
        for table, (feed, *_) in WAITING.items():
            wh.create(f"waiting_{table}", FEED_SCHEMAS[feed])

    def _tables(self, **only: DataFrame) -> Tables:
        return lambda name: only[name] if name in only else self.wh.read(name) if name in STREAMED else self.parents(name)

    def _store(self, table: str, deliveries: DataFrame, **new_parents: DataFrame) -> None:
        """Store the deliveries that find their parent, and then what has waited for them."""
        tables = self._tables(**new_parents)
        rows = loads.applications_rows(None, tables, feed=deliveries) if table == "applications" else loads.ROW_BUILDERS[table](
            {WAITING[table][0]: deliveries}, tables)
        stored = loads.load_table(self.wh, table, rows, self.load_date)
        if stored.rows_inserted:
            for child, (_, parent, *_) in WAITING.items():
                if parent == table and self.wh.batches(f"waiting_{child}"):
                    self._store(child, self.wh.read(f"waiting_{child}"), **{table: stored.kept})

    def resume(self) -> None:
        """Look up all waiting deliveries again and keep only those still without a parent."""
        for table, (_, _, context, parent_id) in WAITING.items():
            room = f"waiting_{table}"
            if self.wh.batches(room):
                waiting = self.wh.read(room)
                self._store(table, waiting)
                placed = match_to_context(waiting, context(self._tables()), [parent_id]).select("feed_row_id")
                self.wh.replace(room, waiting.dropDuplicates(["feed_row_id"]).join(placed, "feed_row_id", "left_anti"))

    def add(self, table: str) -> Callable[[DataFrame, int], None]:
        """What a stream of the table's feed does with each of its batches."""
        def work(batch: DataFrame, batch_id: int) -> None:
            with self.one_at_a_time:
                if table in WAITING:
                    self.wh.append(f"waiting_{table}", batch)
                self._store(table, batch)
        return work

    def result(self) -> DataFrame:
        """Every stored application with its interview and offer, NULL where there is none."""
        offers = self.wh.read("offers").select("interview_id", "final_compensation", "valid_till")
        interviews = self.wh.read("interviews").select("interview_id", "application_id", "interview_date")
        return self.wh.read("applications").join(interviews, "application_id", "left").join(offers, "interview_id", "left").select(
            "candidate_id", "job_id", "application_date", "application_status", "interview_date", "final_compensation",
            offers["valid_till"].alias("offer_valid_till"))


def load_hiring_events(spark: SparkSession, feed_dir: str, parents: Tables, wh: Warehouse, load_date: dt.date,
                       files_per_batch: int | None = None) -> DataFrame:
    """Load all that has arrived in the three feeds, side by side, and return the applications with what followed.

    Progress is kept in ``wh``, so a later run, also by another application, goes on behind the last batch.
    """
    load = HiringLoad(wh, parents, load_date)
    load.resume()
    feeds = {"applications": "application_feed"} | {table: feed for table, (feed, *_) in WAITING.items()}
    running = [
        read_stream(spark, feed_dir, feed, files_per_batch).writeStream.foreachBatch(load.add(table))
        .option("checkpointLocation", f"{wh.root}/stream_load_hiring_events/{feed}").trigger(availableNow=True).start()
        for table, feed in feeds.items()
    ]
    try:
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()
    return load.result()
