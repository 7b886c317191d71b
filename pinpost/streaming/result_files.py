"""Streaming ingestion of result CSV files. Each row is loaded or quarantined exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pinpost.functions.csv_text import COMMAS, Dialect
from pinpost.operators.merging import LOADED, load_verdict
from pinpost.operators.ordering import number_rows
from pinpost.plans.together import run_concurrently
from pinpost.schemas import ENRICHED, NEW_RESULTS, Schema
from pinpost.sources.csv_files import MISFITS, read_records
from pinpost.sources.results import ResultsStore, ResultsTable
from pinpost.sources.scratch import materialize
from pinpost.sources.table import Table
from pinpost.streaming.pieces import Piece, start_foreach_batch


class ResultFileLoader:
    """Parses incoming files with a declared ``schema`` and routes their records to three tables.

    Valid rows go to ``results``, which defaults to a table under ``folder`` that also stores the
    schema's extra columns. Rows that violate its constraints go to ``quarantine`` with their
    ``verdict``, and records that don't match the schema go to ``misfits`` with the reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        results: ResultsStore | None = None,
        dialect: Dialect = COMMAS,
        schema: Schema = NEW_RESULTS,
    ):
        if missing_columns := [name for name in ENRICHED if name not in schema]:
            raise ValueError(
                f"The schema of result files lacks the columns {missing_columns}"
            )
        self.spark = spark
        self.folder = folder
        self.dialect = dialect
        self.schema = schema
        self.results = results or ResultsTable(
            spark, f"{folder}/results", further=schema
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", {**schema, "verdict": "string"}
        )
        self.misfits = Table(spark, f"{folder}/misfits", MISFITS)

    def start(
        self, files: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on ``stream_files`` output."""
        return start_foreach_batch(files, self.folder, self._load, trigger_interval)

    def verdicts(self) -> DataFrame:
        """Return the loaded and quarantined rows, with their validation status in ``verdict``."""
        loaded = self.results.read().withColumn("verdict", lit(LOADED))
        combined = self.quarantine.read().unionByName(loaded, allowMissingColumns=True)
        return combined.select(*self.quarantine.schema)

    def _load(self, batch: Piece) -> None:
        # Safe to collect: Spark has already listed the batch's files on the driver.
        paths = [path for (path,) in batch.rows.collect()]
        records = materialize(
            read_records(self.spark, paths, self.schema, self.dialect), "records"
        )
        validated = records.filter("misfit IS NULL").withColumn(
            "verdict", load_verdict()
        )
        is_valid = col("verdict") == LOADED

        def load_valid_rows() -> None:
            if not self.results.has(batch.load):
                self.results.add(
                    number_rows(validated.filter(is_valid), [], "serial").rows,
                    batch.load,
                )

        malformed = records.filter("misfit IS NOT NULL").select("misfit.*")
        run_concurrently(
            self.spark,
            load_valid_rows,
            partial(self.quarantine.append, validated.filter(~is_valid), batch.load),
            partial(self.misfits.append, malformed, batch.load),
        )
