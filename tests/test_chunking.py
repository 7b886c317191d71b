import json

import pytest

from pinpost.operators import chunking
from pinpost.schemas import CHUNK_COMMITS, COORDINATES
from tests.support import assert_rows_equal, timestamp_at, make_df, collect_rows


def points(spark, count):
    rows = [(10 * i, 50 + i / 3_000, (i - 1) * 1e-7) for i in reversed(range(count))]
    return make_df(spark, COORDINATES, rows).repartition(3)


@pytest.mark.parametrize(
    ("count", "chunk_count", "min_size", "sizes"),
    [
        (10, 3, 1, [3, 3, 3, 1]),
        (2, 500, 1, [1, 1]),
        (10, 500, 4, [4, 4, 2]),
        (0, 500, 1, []),
    ],
)
def test_remainder_forms_extra_chunks(spark, count, chunk_count, min_size, sizes):
    chunked = chunking.assign_chunks(
        points(spark, count), ["row_id"], chunk_count, min_size
    )
    assert chunked.point_count == count
    assert [
        row[1] for row in collect_rows(chunking.chunk_manifest(chunked.points))
    ] == sizes


def test_requests_contain_each_point_once_in_order_at_full_precision(
    spark, either_size
):
    source_df = points(spark, 501)
    chunked_df, _, chunk_size = chunking.assign_chunks(source_df, chunk_count=2)
    requests_df = chunking.build_bulk_requests(chunked_df, chunk_size)
    batches = requests_df.orderBy("chunk_id", "batch_no").collect()

    assert [batch.point_count for batch in batches] == [100, 100, 50, 100, 100, 50, 1]
    assert [batch.batch_no for batch in batches] == [0, 1, 2, 0, 1, 2, 0]
    expected = [
        {"latitude": lat, "longitude": lon} for _, lat, lon in collect_rows(source_df)
    ]
    assert [
        p for batch in batches for p in json.loads(batch.payload)["geolocations"]
    ] == expected
    assert [p.asDict() for batch in batches for p in batch.geolocations] == expected


def test_uncommitted_chunks_are_pending_per_sink(spark):
    committed = [(0, "csv"), (0, "csv"), (0, "db"), (2, "db"), (1, "DB"), (9, "csv")]
    commits_df = make_df(
        spark, CHUNK_COMMITS, [(*commit, timestamp_at(0)) for commit in committed]
    )
    pending_df = chunking.find_pending_chunks(
        spark.range(3).toDF("chunk_id"), commits_df, ["csv", "db"]
    )
    assert_rows_equal(pending_df, [(1, "csv"), (1, "db"), (2, "csv")])
