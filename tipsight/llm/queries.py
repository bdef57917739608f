"""Predefined corpus queries. Each takes a SparkSession and the directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.llm.columns import utf8_bytes, word_count
from tipsight.llm.licenses import scan_licenses
from tipsight.llm.mixing import cyclic_weights, plan_mix
from tipsight.llm.multi_index import build_index, search, select_valid_vectors
from tipsight.llm.pieces import PieceTokenizer, encode_and_decode
from tipsight.llm.quality_classifier import (
    SubwordModel,
    score_quality,
    train_classifier,
)
from tipsight.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_rules,
    select_cutoffs,
    with_text_counts,
)
from tipsight.llm.sharding import shuffle_into_shards
from tipsight.llm.simhash import near_duplicate_groups
from tipsight.llm.warc import read_archives, write_archives
from tipsight.sources.storage import (
    SharedPath,
    child,
    materialize,
    create_scratch_folder,
)

NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)

_MIN_BYTES_PER_TASK = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file so it uses multiple cores."""
    path = SharedPath(spark, data_dir) / "documents.parquet"
    docs = spark.read.parquet(path.uri)
    size_bytes = path.usage()[1] if path.is_file() else 0
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else docs
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the top 20 inner-product matches of each embedding whose id is divisible by 20."""
    vectors = select_valid_vectors(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(F.col("id") % QUERY_ID_STEP == 0)
    return search(build_index(vectors), queries, NUM_NEIGHBOURS)


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences each document declares, with the position and text of every notice."""
    scanned_df = scan_licenses(read_documents(spark, sf_dir))
    return scanned_df.select("doc_id", "licenses", "findings")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return tokenise(read_documents(spark, sf_dir)).drop("ids")


def tokenise(docs: DataFrame) -> DataFrame:
    """Return each row's EOS-terminated token `ids`, with digests of the ids and decoded text."""
    tokenised_df = encode_and_decode(docs, PieceTokenizer.load(docs.sparkSession))
    return tokenised_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 40 shards of equal row count."""
    doc_sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(doc_sizes, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, sf_dir: str) -> SubwordModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_classifier(read_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of being good and whether it is at least 0.7."""
    docs = read_documents(spark, sf_dir)
    scored_df = score_quality(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    scratch_dir = create_scratch_folder(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), scratch_dir)
    records = read_archives(spark, scratch_dir, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, sf_dir)
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs = with_text_counts(read_documents(spark, sf_dir))
    counts_df = materialize(docs.select("doc_id", "lang", *COUNT_COLUMNS))
    cutoffs = select_cutoffs(
        counts_df, read_table(spark, sf_dir, "labels"), text_col=None
    )
    evaluated_df = apply_rules(counts_df, cutoffs, text_col=None)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_id, start, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW w AS (PARTITION BY row_id ORDER BY start)
), repeated AS (
    SELECT row_id, start FROM windows QUALIFY count(phrase) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS words_covered
    FROM (SELECT row_id, unnest([start, start + 1, start + 2]) AS place FROM repeated)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id)
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1."""
    docs = read_documents(spark, sf_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    detail_cols = ["source", "rate", "copies"]
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, *detail_cols
    )
