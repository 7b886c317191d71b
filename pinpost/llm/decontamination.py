"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every document window is
hashed and looked up map-side, and each match is verified against the actual words to rule out hash
collisions. Only matches are shuffled, never document text. Everything runs in the JVM.

Words are runs of anything but ASCII punctuation, whitespace and control characters, with A to Z
lowercased. A benchmark item yields every run of ``window`` words; a shorter item is one window.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from pinpost.llm.frames import broadcast_if_small
from pinpost.sources.scratch import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 * 2**20

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_ENTRY_BYTES = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report each ``documents`` (doc_id, text) row's overlap with ``benchmark`` (item_id, text).

    The result has ``doc_id``, ``n_words``, ``hit_words`` (the ascending, zero-based positions of
    words in any matched window) and ``item_ids`` (ascending). A benchmark larger than
    ``broadcast_bytes`` is split into chunks of that size, with one document scan per chunk.

    Null and empty texts have no words and no windows. Each duplicate row gets its own result, and
    a null ``doc_id`` is preserved. An item with a null id flags words but isn't listed. An empty
    benchmark produces no matches. Other columns are ignored.
    """
    contamination = _compute_contamination(
        documents, benchmark, window, broadcast_bytes
    )
    with_duplicates = contamination.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return with_duplicates.select("doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return uncontaminated rows with all their columns. Each row is checked on its own text."""
    contaminated, join_condition = _prepare_contamination_join(
        documents, benchmark, window, broadcast_bytes
    )
    return documents.join(contaminated, join_condition, "left_anti")


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``; keep all rows and columns.

    The remaining text keeps its case and spacing, and text with no matches is unchanged.
    """
    contaminated, join_condition = _prepare_contamination_join(
        documents, benchmark, window, broadcast_bytes
    )
    text = documents["text"]
    joined = documents.join(contaminated, join_condition, "left").select(
        struct(documents["*"]).alias("document"),
        contaminated["hit_words"],
        when(
            contaminated["hit_words"].isNotNull(),
            regexp_extract_all(
                text, lit(f"{_WORD_CHAR_PATTERN}+{_SEPARATOR_PATTERN}*"), 0
            ),
        ).alias("parts"),
    )
    clean_positions = array_except(sequence(lit(0), size("parts") - 1), "hit_words")
    remaining_text = array_join(
        transform(clean_positions, lambda pos: get("parts", pos)), ""
    )
    cleaned_text = concat(
        regexp_extract("document.text", f"^{_SEPARATOR_PATTERN}*", 0), remaining_text
    )
    cleaned_document = col("document").withField(
        "text", coalesce(cleaned_text, "document.text")
    )
    return joined.select(cleaned_document.alias("document")).select("document.*")


def _prepare_contamination_join(
    documents: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the table of contaminated documents and the condition to join it to ``documents``."""
    matches = _compute_contamination(
        documents, benchmark, window, broadcast_bytes
    ).filter("size(hit_words) > 0")
    contaminated = materialize(
        matches.select("doc_id", "text_hash", "hit_words"), "contaminated"
    )
    same_id = documents["doc_id"].eqNullSafe(contaminated["doc_id"])
    return broadcast_if_small(contaminated), same_id & (
        xxhash64(documents["text"]) == contaminated["text_hash"]
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Aggregate matches per distinct id and text, with the input row count in ``copies``."""
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    windows = materialize(_build_benchmark_windows(benchmark, window), "windows")
    entry_bytes = octet_length("phrase") + octet_length(to_json("items")) + _ENTRY_BYTES
    lengths, table_bytes = windows.agg(
        collect_set("length"), F.sum(entry_bytes)
    ).first()
    lengths = sorted(lengths) or [window]
    n_passes = max(1, math.ceil((table_bytes or 0) / broadcast_bytes))

    chunks = (windows.filter(pmod("hash", lit(n_passes)) == i) for i in range(n_passes))
    scans = [_find_window_matches(documents, chunk, lengths) for chunk in chunks]
    if n_passes > 1:
        # Materialize each scan separately so only one broadcast hash table is in memory at a time.
        scans = [materialize(scan, "hits") for scan in scans]

    spans = collect_set(when(col("length") > 0, struct("place", "length")))
    matched_positions = transform(
        spans, lambda span: sequence(span.place, span.place + span.length - 1)
    )
    by_document = reduce(DataFrame.union, scans).groupBy(
        "doc_id", "text_hash", "n_words"
    )
    return by_document.agg(
        (count_if(col("place") < 0) / (len(lengths) * n_passes))
        .cast("int")
        .alias("copies"),
        sort_array(array_distinct(flatten(matched_positions))).alias("hit_words"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window's ``hash``, ``length``, normalised ``phrase`` and ``items``."""
    items = _with_words(benchmark, col("item_id")).filter("size(words) > 0")
    length = least(size("words"), lit(window))
    window_starts = items.withColumn(
        "place", explode(sequence(lit(0), size("words") - length))
    )
    windows = window_starts.select(
        "item_id",
        _window_hash(window).alias("hash"),
        length.alias("length"),
        _normalised_phrase(length).alias("phrase"),
    )
    return windows.groupBy("hash", "length", "phrase").agg(
        collect_set("item_id").alias("items")
    )


def _find_window_matches(
    documents: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return verified matches, plus a sentinel row (``place`` = -1) per document and length."""
    tokenised = _with_words(
        documents, col("doc_id"), xxhash64("text").alias("text_hash")
    )
    window_starts = tokenised.withColumn(
        "place", explode_outer(sequence(lit(-1), size("words") - 1))
    )
    probes = window_starts.withColumn(
        "probe", explode_outer(array(*map(_window_hash, lengths)))
    )
    same_phrase = when(
        col("place") >= 0, _normalised_phrase(col("length")) == col("phrase")
    )
    joined = probes.join(
        broadcast(windows), (col("probe") == col("hash")) & same_phrase, "left"
    )
    return joined.filter("place < 0 OR length IS NOT NULL").select(
        "doc_id",
        "text_hash",
        size("words").cast("long").alias("n_words"),
        "place",
        "length",
        "items",
    )


def _with_words(df: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Tokenise ``text`` into case-preserving ``words`` and their case-insensitive ``hashes``.

    Hashing lowercases all letters, which is cheaper; ``_normalised_phrase`` verifies each match.
    """
    words = regexp_extract_all(
        coalesce("text", lit("")), lit(f"{_WORD_CHAR_PATTERN}+"), 0
    )
    hashes = transform("words", lambda word: xxhash64(lower(word)))
    return df.select(*passthrough_cols, words.alias("words")).withColumn(
        "hashes", hashes
    )


def _window_hash(length: int) -> Column:
    """Hash ``length`` words starting at ``place``. Positions past the end don't affect the hash."""
    return xxhash64(*(get("hashes", col("place") + offset) for offset in range(length)))


def _normalised_phrase(length: Column) -> Column:
    phrase = array_join(F.slice("words", col("place") + 1, length), " ")
    return translate(phrase, string.ascii_uppercase, string.ascii_lowercase)
