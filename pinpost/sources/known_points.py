"""An index of the points in a results table, for selective lookups without a full scan.

Points are stored as sorted Parquet with small pages. A lookup pushes a latitude predicate down to
the reader, which skips pages that can't match. Each append writes a segment directory named
``<id before>-<last id>-<points>``. Recent segments that aren't much larger are compacted into it,
so the number of segments to search grows logarithmically with the number of points.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, floor

from pinpost.schemas import POINT
from pinpost.sources.location import Location
from pinpost.sources.scratch import materialize
from pinpost.sources.table import read_folders

# Lookups with more latitudes than this merge adjacent ones into wider bands.
MOST_BANDS = 2048

_BANDS_PER_DEGREE = [2**power for power in range(20, -9, -4)]
_GROWTH_FACTOR = 2
_MIN_PAGE_ROWS = 16
_ROW_GROUP_BYTES = 8 * 2**20


class _IndexSegment(NamedTuple):
    id_before: int
    last_id: int
    points: int


class KnownPointsIndex:
    """An index of the points of all results up to ``last_id``. It may contain duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def last_id(self) -> int:
        return max((segment.last_id for segment in self._parts()), default=0)

    def add(
        self, points_df: DataFrame, last_id: int, sorted_count: int | None = None
    ) -> None:
        """Index the points of new results up to ``last_id``, which must exceed the current one.

        If the points are already range-partitioned and sorted, pass their row count as
        ``sorted_count``. This skips the sort unless earlier segments are compacted with them.
        """
        count = points_df.count() if sorted_count is None else sorted_count
        segments, to_compact = self._parts(), []
        while segments and segments[-1].points <= _GROWTH_FACTOR * count:
            to_compact.append(segments.pop())
            count += to_compact[-1].points
        segment_df = points_df.select(*POINT).union(self._read(to_compact))
        if to_compact or sorted_count is None:
            segment_df = segment_df.repartitionByRange(*POINT).sortWithinPartitions(
                *POINT
            )
        parquet_options = {
            "parquet.page.row.count.limit": max(
                _MIN_PAGE_ROWS, math.isqrt(count // MOST_BANDS)
            ),
            "parquet.page.size.row.check.min": _MIN_PAGE_ROWS,
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.enable.dictionary": False,
        }
        segment = _IndexSegment(segments[-1].last_id if segments else 0, last_id, count)
        self._folder_of(segment).publish_once(
            segment_df.write.options(**parquet_options).parquet
        )

    def near(self, points_df: DataFrame) -> DataFrame:
        """Return the indexed points in narrow latitude bands that cover the given points."""
        segments = self._parts()
        # Using more bands than there are pages would not improve page skipping.
        max_bands = min(
            MOST_BANDS, sum(segment.points for segment in segments) // _MIN_PAGE_ROWS
        )
        if max_bands < 2:
            return self._read(segments)
        return materialize(
            self._in_bands(segments, _compute_latitude_bands(points_df, max_bands)),
            "known-points",
        )

    def _in_bands(
        self, segments: Sequence[_IndexSegment], bands: Sequence[tuple[float, float]]
    ) -> DataFrame:
        # The predicate is too large to compile, so scan in a cloned session with codegen disabled.
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set("spark.sql.codegen.wholeStage", False)
        session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
        session.conf.set("spark.sql.subexpressionElimination.enabled", False)
        return read_folders(session, map(self._folder_of, segments), POINT).filter(
            _build_band_predicate(bands)
        )

    def _parts(self) -> list[_IndexSegment]:
        """List the segments not superseded by a later compaction, oldest first."""
        segments = []
        for segment in sorted(
            _IndexSegment(*map(int, name.split("-"))) for name in self.location.names()
        ):
            if not segments or segment.last_id > segments[-1].last_id:
                segments = [
                    *(prev for prev in segments if prev.id_before < segment.id_before),
                    segment,
                ]
        return segments

    def _folder_of(self, part: _IndexSegment) -> Location:
        return self.location / "-".join(map(str, part))

    def _read(self, segments: Sequence[_IndexSegment]) -> DataFrame:
        return read_folders(self.spark, map(self._folder_of, segments), POINT)


def _compute_latitude_bands(
    points_df: DataFrame, max_bands: int
) -> list[tuple[float, float]]:
    """Return the (min, max) bounds of latitude bands covering the points, in ascending order.

    Uses the narrowest band width whose approximate band count is within ``max_bands``.
    """
    band_keys = [floor(col("lat") * per_degree) for per_degree in _BANDS_PER_DEGREE]
    counts = points_df.agg(
        *(approx_count_distinct(key, 0.1) for key in band_keys)
    ).first()
    band_key = next(
        (key for key, count in zip(band_keys, counts) if count <= max_bands),
        band_keys[-1],
    )
    return sorted(
        row[1:]
        for row in points_df.groupBy(band_key).agg(F.min("lat"), F.max("lat")).collect()
    )


def _build_band_predicate(bands: Sequence[tuple[float, float]]) -> str:
    """Build a SQL predicate that binary-searches the bands and supports Parquet page skipping."""
    if len(bands) < 2:
        return (
            "".join(f"lat >= {low}D AND lat <= {high}D" for low, high in bands)
            or "false"
        )
    south = bands[: len(bands) // 2]
    north = bands[len(bands) // 2 :]
    pivot = f"{north[0][0]}D"
    return f"(lat < {pivot} AND {_build_band_predicate(south)} OR lat >= {pivot} AND {_build_band_predicate(north)})"
