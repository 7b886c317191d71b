"""Streaming jobs that maintain the top postcodes and the best result for each point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinpost.operators.merging import best_per_point
from pinpost.operators.reports import TOP_COUNT, most_frequent, postcode_counts
from pinpost.schemas import NEW_RESULTS, Schema
from pinpost.sources.table import Table, read_folders
from pinpost.streaming.pieces import Piece, start_foreach_batch

TOP_POSTCODES: Schema = {"postcode": "string", "frecuencia": "bigint"}

_MAX_LOADS = 100


class TopPostcodes:
    """Maintains ``report``, the most frequent postcodes, as results are appended.

    Spark's state store holds the counts. Since counts only increase, the new top N must come from
    the previous top N or the latest micro-batch. A refresh therefore reads no other postcodes, and
    replaying it is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, count: int = TOP_COUNT):
        self.folder, self.count = folder, count
        self.report = Table(spark, f"{folder}/report", TOP_POSTCODES)

    def start(
        self, results: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on a stream with a ``postcode`` column."""
        return start_foreach_batch(
            postcode_counts(results),
            self.folder,
            self._refresh,
            trigger_interval,
            "update",
        )

    def _refresh(self, batch: Piece) -> None:
        def merge_top_postcodes(current_top: DataFrame) -> DataFrame:
            candidates = current_top.union(most_frequent(batch.rows, self.count))
            counts = candidates.groupBy("postcode").agg(
                F.max("frecuencia").alias("frecuencia")
            )
            return most_frequent(counts, self.count)

        self.report.rewrite(merge_top_postcodes)


class BestResults:
    """Maintains the best result for each point, handling late and duplicate lookups.

    Rows with a postcode rank first, then by latest ``fetched_at``, then by highest ``row_id``. Each
    micro-batch is deduplicated and appended, and ``read`` deduplicates across loads
    (merge-on-read). Loads are compacted once the appended data is as large as the first load, so
    the amortized cost of a batch scales with the batch size rather than the table size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._table = Table(spark, f"{folder}/best", NEW_RESULTS)

    def start(
        self, results: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on a stream of new results."""
        return start_foreach_batch(
            results, self.folder, lambda batch: self.merge(batch.rows), trigger_interval
        )

    def merge(self, rows: DataFrame) -> None:
        """Upsert rows idempotently, compacting the table when needed."""
        self._table.append(_select_best_results(rows))
        base_size, *delta_sizes = (load_dir.size() for load_dir in self._table.loads())
        if delta_sizes and (
            sum(delta_sizes) >= base_size or len(delta_sizes) >= _MAX_LOADS
        ):
            self._table.rewrite(_select_best_results)

    def read(self) -> DataFrame:
        """Return the best row for each point."""
        loads = self._table.loads()
        rows = read_folders(self._table.spark, loads, NEW_RESULTS)
        return _select_best_results(rows) if len(loads) > 1 else rows


def _select_best_results(rows: DataFrame) -> DataFrame:
    return best_per_point(rows.select(*NEW_RESULTS), ["fetched_at", "row_id"])
