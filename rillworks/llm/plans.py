"""Plans that run the operators with production settings on a directory of Parquet tables.

The input tables are documents (doc_id, text), pages (page_id, url, html), benchmark (item_id, text) and labels (doc_id,
toxic). Plans that can be expressed in SQL are followed by an equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from rillworks.llm import language_model, pieces, pii, toxicity
from rillworks.llm.decontamination import find_contamination
from rillworks.llm.exact_dedup import exact_duplicates, without_white_space
from rillworks.llm.html_text import extract_main_text
from rillworks.llm.near_dedup import SimilarityConfig, find_near_duplicates
from rillworks.llm.pii_patterns import PATTERN_KINDS
from rillworks.llm.tables import sanitise_text
from rillworks.llm.token_counts import CountCache, count_tokens
from rillworks.llm.url_filter import (
    UNWANTED_HOST_WORDS,
    Rule,
    find_hosts_with_keywords,
    classify_urls,
)
from rillworks.llm.vocabularies import Vocabulary
from rillworks.workspace import Workspace

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(similarity=0.85)
    ).drop("row_key")


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, n AS n_shingles, component_id, doc_id = component_id AS kept,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM components JOIN sizes USING (doc_id)
"""


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Runs with the same ``cache_dir`` share cached counts."""
    cache = CountCache(spark, cache_dir or Workspace(spark).output("token_counts"))
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(spark, PIECE_MODEL),
        cache,
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_BARE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP_SQL = f"""
WITH worded AS (SELECT doc_id, {_BARE_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_BARE_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
grams AS (
    SELECT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM items WHERE width > 0),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM worded, (SELECT DISTINCT width FROM grams)),
hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM windows JOIN grams USING (gram)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and include a text digest for auditing."""
    digest = sha2(without_white_space(sanitise_text()), 256).alias("text_sha256")
    return exact_duplicates(read_table(spark, data_dir, "documents"), carry=[digest])


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the pattern matches."""
    documents = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(documents, pii.train_on_corpus(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and check that they decode to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def encode_and_verify(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_tokens, token_ids and round_trip for each document."""
    vocabulary = Vocabulary.load(documents.sparkSession, PIECE_MODEL)
    return pieces.decode(pieces.encode(documents, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a keyword-based host blocklist."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, find_hosts_with_keywords(pages), URL_RULES)


URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
cut AS (SELECT page_id, unnest(regexp_extract(url, '://([^/?#]*)([^?#]*)', ['text', 'rest'])) FROM pages),
parts AS (SELECT page_id, {_LOWERED_SQL} AS host, coalesce(rest, '') AS path FROM cut),
ruled AS (
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
           arg_max(verdict, length(domain || prefix)) AS ruling,
           list_has_any(regexp_split_to_array(host, '[^a-z]+'), {list(UNWANTED_HOST_WORDS)}) AS listed
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY page_id, host, path)
SELECT page_id, host, path, rule, coalesce(ruling, if(listed, 'block', 'allow')) AS verdict, listed FROM ruled
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under bigram and unigram models trained on 6/7 of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = language_model.train(documents.filter(~held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels to evaluate the classifier."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score(documents, train_toxicity_model(documents, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on ``documents``, excluding the held-out labels."""
    return toxicity.train(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_in_fold(0, 5)),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text and add its character count."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
