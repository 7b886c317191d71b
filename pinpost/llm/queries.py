"""Queries that run each corpus operator on a directory of Parquet tables, given ``(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Results contain checksums instead of
long texts and token ids, so that runs are easy to compare.

In all queries, ids are integers, texts are never truncated, extra columns are ignored, and an
empty input returns no rows. Documents and pages that are duplicated or have a null id are
processed like any other row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from pinpost.llm import (
    decontamination,
    html_text,
    language,
    likelihood,
    near_duplicates,
    neighbours,
    packing,
    pii,
    sharding,
    token_shards,
    warc,
)
from pinpost.llm.page_layouts import generate_example_pages
from pinpost.llm.pii_patterns import HIGH_CONFIDENCE_KINDS
from pinpost.llm.tokens import TextEncoder
from pinpost.queries.tables import read_raw_table
from pinpost.sources.scratch import materialize, new_scratch_path

NUM_SHARDS = 24
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position.

    A null or empty text yields a single piece containing only the EOS token.
    """
    documents = read_raw_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(documents, TextEncoder())
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_pieces_to_sequences(
        checksums, packing.estimate_num_partitions(documents)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector, with the index's recall and cost.

    Self-matches are excluded. Vectors that are null, zero or non-finite, or have a null id, are
    excluded from both queries and results.
    """
    vectors = read_raw_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, NUM_NEIGHBOURS)
    matches = neighbours.search(
        index, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )
    return matches.withColumns(
        {"index_recall": lit(index.recall), "index_cost": lit(index.cost)}
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shuffled shards, balanced by byte size.

    Identical texts are adjacent in the same shard, unless together they exceed the shard size.
    A null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    records = read_raw_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return sharding.assign_shards(
        records, ["doc_id"], "size", NUM_SHARDS, group=["text_hash"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    A null or empty text has no words, and an item without words matches nothing.
    """
    contamination = decontamination.find_contamination(
        read_raw_table(spark, data_dir, "documents"),
        read_raw_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training.

    A text that is null or has no letters is labelled ``und``. Null ids are never held out, rows
    with a null language are ignored in training, and ties are broken alphabetically.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_raw_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        documents, language.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group.

    A text that is null or has no words forms a singleton group.
    """
    return near_duplicates.find_near_duplicates(
        read_raw_table(spark, data_dir, "documents")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the verified records, failing on any corruption.

    Null HTML is written as an empty payload.
    """
    output_dir = new_scratch_path(spark, "archives")
    warc.write_warc(read_raw_table(spark, data_dir, "pages"), output_dir)
    error = raise_error(concat_ws(" ", "file", col("offset").cast("string"), "problem"))
    record_type = when(col("problem").isNotNull(), error).otherwise(col("record_type"))
    return warc.read_warc(spark, output_dir, with_payload=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        record_type.alias("record_type"),
        "refers_to",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the whole corpus.

    A text that is null or has no words gets a likelihood of 0 and a null perplexity.
    """
    documents = read_raw_table(spark, data_dir, "documents")
    return likelihood.score(documents, likelihood.train(documents))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a model trained on the example layouts.

    A page that is null, empty or entirely boilerplate yields an empty text.
    """
    model = html_text.train(generate_example_pages(spark))
    return html_text.extract_text(read_raw_table(spark, data_dir, "pages"), model)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed shards and summarise each stored document.

    A null or empty text is stored as just the EOS token. Null ids sort first, and ties on id are
    broken by text.
    """
    output_dir = new_scratch_path(spark, "tokens")
    documents = read_raw_table(spark, data_dir, "documents")
    token_shards.write_token_shards(documents, output_dir, TextEncoder())
    stored = token_shards.read_token_shards(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans`` as comma-separated kind:start:end entries.

    High-confidence spans are also counted by kind and hashed into ``base_sha256``. A null or empty
    text has no spans and gets the checksum of the empty string.
    """
    documents = read_raw_table(spark, data_dir, "documents").select("doc_id", "text")
    candidates = materialize(pii.scan_candidates(documents).drop("text"), "candidates")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.classify_spans(candidates, pii.train(candidates)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )
