import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from pinpost.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import make_df


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_stay_balanced_and_sorted_with_hot_key_and_duplicates(spark):
    rng = random.Random(0)
    rows = [(rng.random(), int(rng.lognormvariate(4, 1)) + 1) for _ in range(8_000)]
    rows += [(0.5, 90)] * 4_000
    sharded_df = assign_shards(
        make_df(spark, "key double, size long", rows), ["key"], "size", 7
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()

    shards = group_by_shard(sharded_df)
    assert [
        tuple(row[:2]) for shard_id in range(7) for row in shards[shard_id]
    ] == sorted(rows)
    sizes = [size for _, size in rows]
    for shard_rows in shards.values():
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 7) <= max(sizes)


def test_edge_case_documents_keep_columns_and_are_written_by_shard(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (9, "long " * 50_000),
    ]
    docs = make_documents(spark, rows).withColumn("shard", lit("replaced"))
    sharded_df = assign_shards(docs, [xxhash64("text"), "doc_id"], document_size(), 24)
    assert docs.drop("shard").exceptAll(sharded_df.drop("shard", "slot")).isEmpty()
    assert sum(map(len, group_by_shard(sharded_df).values())) == len(rows)

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert sharded_df.exceptAll(written_df).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(make_documents(spark, []), ["doc_id"], document_size(), 3).count()
        == 0
    )


def make_grouped_shards(spark, group_sizes):
    """Shard groups of the given sizes plus many small ones; return the shards and mean row count."""
    rng = random.Random(0)
    counts = [*group_sizes, *(rng.randint(1, 4) for _ in range(2_000))]
    rows = [
        (group * 7919 % 2_111, 100)
        for group, count in enumerate(counts)
        for _ in range(count)
    ]
    df = make_df(spark, "text long, size long", rows).withColumn("id", lit(1))
    sharded_df = assign_shards(df, ["id"], "size", 6, group=["text"])
    return (
        group_by_shard(sharded_df.withColumn("task", spark_partition_id())),
        len(rows) / 6,
    )


def test_groups_are_colocated_in_balanced_shards_and_skewed_group_spans_tasks(spark):
    shards, mean_rows = make_grouped_shards(spark, [1_200, 1_000, 700, 400, 90, 30, 20])
    assert all(
        abs(len(shards[shard_id]) - mean_rows) <= 0.02 * mean_rows
        for shard_id in range(6)
    )
    assignments = {
        (row.text, shard_id)
        for shard_id, shard_rows in shards.items()
        for row in shard_rows
    }
    assert len(assignments) == len({text for text, _ in assignments})
    assert all(
        shard_rows == sorted(shard_rows, key=lambda row: row.text)
        for shard_rows in shards.values()
    )
    assert (
        len(
            {
                row.task
                for shard_rows in shards.values()
                for row in shard_rows
                if row.text == 0
            }
        )
        > 4
    )


def test_only_oversized_groups_are_split_across_shards(spark):
    shards, mean_rows = make_grouped_shards(spark, [3_000, 500])
    assert all(
        abs(len(shards[shard_id]) - mean_rows) <= 0.02 * mean_rows
        for shard_id in range(6)
    )
    shards_per_group = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    )
    assert [text for text, count in shards_per_group.items() if count > 1] == [0]
