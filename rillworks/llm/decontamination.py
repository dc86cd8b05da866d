"""Detect and remove benchmark contamination in training text, using only DataFrame functions.

The hashes of the benchmark's word n-grams are broadcast. Every document n-gram is probed against them during the scan,
and the few candidates are verified by exact match. Only verified matches and one row per document are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than the
window forms a single n-gram. Null and empty texts have no words, in either input, and texts are never truncated.
Duplicate items count once; an item with a null id still matches words but is omitted from item_ids. An empty
benchmark matches nothing, and an empty documents table returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rillworks.arguments import require_integer
from rillworks.functions.binding import let
from rillworks.llm.joins import split_documents
from rillworks.llm.tables import (
    CheckpointStore,
    ascii_lower,
    select_id_and_text,
    repeat_rows,
    row_key,
    sanitise_text,
)
from rillworks.operators.key_filter import split_by_bloom_filter
from rillworks.operators.small_tables import broadcast_if_small, measure_table_size

WINDOW_WORDS = 10

# All ASCII characters except letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the words of each (doc_id, text) row that are covered by an n-gram of the benchmark (item_id, text).

    Returns doc_id, n_words, n_hit, item_ids (sorted as strings), spans (runs of matched words as 1-based first_word
    and last_word) and row_key. Duplicate rows each get a result, and ids may be null or non-unique.
    """
    require_integer("window_words", window_words, 1)
    with CheckpointStore(documents.sparkSession) as checkpoints:
        benchmark_ngrams = checkpoints.keep(
            _build_benchmark_windows(benchmark, window_words)
        )
    widths = sorted(
        row.width for row in benchmark_ngrams.select("width").distinct().collect()
    )

    # Each document also gets a zero-width sentinel window that passes every filter, so it always reaches the output.
    is_sentinel = col("width") == 0
    last_start = when(is_sentinel, 1).otherwise(size("words") - col("width") + 1)
    windows = (
        select_id_and_text(documents)
        .select(row_key().alias("row_key"), _tokenize(col("text")).alias("words"))
        .withColumn("width", explode(lit([0, *widths])))
        .withColumn(
            "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
    )
    sentinel_hash = documents.sparkSession.range(1).select(
        xxhash64(array().cast("array<string>"))
    )
    candidates = _filter_candidate_windows(
        windows, benchmark_ngrams.select("gram_hash").union(sentinel_hash).distinct()
    ).select(
        "row_key",
        size("words").alias("n_words"),
        "width",
        "start",
        array_join(_word_window(), " ").alias("gram"),
    )
    ngram_lookup = broadcast_if_small(
        benchmark_ngrams.select("gram", "item_id", lit(True).alias("verified"))
    )
    verified = candidates.join(ngram_lookup, "gram", "left").filter(
        is_sentinel | col("verified")
    )

    per_document = verified.groupBy("row_key").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        count_if(is_sentinel).alias("copies"),
        collect_set(when(~is_sentinel, struct("start", "width"))).alias("windows"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    matched_positions = flatten(
        transform("windows", lambda hit: sequence(hit.start, hit.start + hit.width - 1))
    )
    return (
        repeat_rows(
            per_document.withColumn(
                "covered", sort_array(array_distinct(matched_positions))
            ),
            "copies",
        )
        .withColumns(
            {
                "n_hit": size("covered").cast("bigint"),
                "spans": _positions_to_spans(col("covered")),
            }
        )
        .select("row_key.doc_id", "n_words", "n_hit", "item_ids", "spans", "row_key")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that contain no benchmark n-gram, preserving all columns."""
    candidates, clean = _split_by_contamination(documents, benchmark, window_words)
    return clean.union(candidates.filter(col("spans").isNull()).select("row.*"))


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and other columns."""
    candidates, clean = _split_by_contamination(documents, benchmark, window_words)
    cleaned_text = when(col("spans").isNull(), col("row.text")).otherwise(
        _remove_spans(sanitise_text("row.text"), col("spans"))
    )
    return clean.union(
        candidates.withColumn("row", col("row").withField("text", cleaned_text)).select(
            "row.*"
        )
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(f"[^{_SEPARATORS}]+"), 0)


def _word_window() -> Column:
    return F.slice("words", col("start"), col("width"))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    return (
        benchmark.select(
            col("item_id").cast("string"), _tokenize(sanitise_text()).alias("words")
        )
        .filter(size("words") > 0)
        .withColumn("width", least(size("words"), lit(window_words)))
        .withColumn(
            "start", explode(sequence(lit(1), size("words") - col("width") + 1))
        )
        .withColumns(
            {
                "gram": array_join(_word_window(), " "),
                "gram_hash": xxhash64(_word_window()),
            }
        )
        .select("item_id", "width", "gram", "gram_hash")
        .distinct()
    )


def _filter_candidate_windows(windows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Filter windows by hash. If ``hashes`` is too large to broadcast, use a Bloom filter (allows false positives)."""
    if measure_table_size(hashes).fits_broadcast:
        return windows.join(
            broadcast(hashes), xxhash64(_word_window()) == col("gram_hash"), "left_semi"
        )
    return split_by_bloom_filter(windows, xxhash64(_word_window()), hashes)[0]


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first_word"), last.alias("last_word")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched_tokens(tokens: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span.last_word + 1), 1)
        ends = array_append(spans.first_word, size(tokens) + 1)
        return array_join(
            flatten(
                zip_with(
                    starts, ends, lambda start, end: F.slice(tokens, start, end - start)
                )
            ),
            "",
        )

    words_with_separators = regexp_extract_all(
        text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    return concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        let(words_with_separators, concat_unmatched_tokens),
    )


def _split_by_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidates (a ``row`` struct with its ``spans``) and clean rows, which skip the shuffle."""
    contaminated = find_contamination(documents, benchmark, window_words).filter(
        col("n_hit") > 0
    )
    with CheckpointStore(documents.sparkSession) as checkpoints:
        matched_spans = checkpoints.keep(
            contaminated.select("row_key", "spans").distinct()
        )
    candidates, clean = split_documents(documents, matched_spans)
    return candidates.join(matched_spans, "row_key", "left"), clean
