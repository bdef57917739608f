"""Pipeline from raw documents to token ids: two quality filters, deduplication, mixing, tokenisation.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
All stages but the last preserve their input columns, regardless of column names. Texts are never
truncated, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipsight.llm import queries
from tipsight.llm.columns import unused_column_name, word_count
from tipsight.llm.mixing import cyclic_weights, mix_documents
from tipsight.llm.quality_classifier import filter_by_quality
from tipsight.llm.quality_rules import filter_by_rules, select_cutoffs
from tipsight.llm.simhash import drop_near_duplicates
from tipsight.sources.storage import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a base rule or a cutoff validated for their language.

    Empty texts fail the minimum word count. Cutoffs are inclusive, duplicate rows get the same
    result, null is treated as a separate language, and rows with a null id are evaluated normally.
    """
    return filter_by_rules(
        docs, select_cutoffs(docs, queries.read_table(spark, sf_dir, "labels"))
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality classifier's threshold.

    The model is trained on the unfiltered corpus because the rules leave too few negative examples.
    Only the text is scored, so duplicate rows get the same result and nulls in other columns have
    no effect. Empty texts are scored with the positive class prior. The threshold is inclusive.
    """
    return filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Texts with no words form a single group. Exact duplicate rows collapse to one, and a row with a
    null id is kept only if every id in its group is null.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source reaches its target share of the word count.

    Null is treated as a separate source and comes last when weights are assigned round-robin.
    Empty texts count as zero words. Rows with the same source, id and word count (nulls compare
    equal) get the same number of copies.
    """
    size_col = unused_column_name(docs, "size")
    sized_docs = docs.withColumn(size_col, word_count("text"))
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(sized_docs, weights, size_col=size_col).drop(size_col)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, then decode them as a round-trip check.

    Duplicate rows and rows with a null id are preserved, and an empty text encodes to just the EOS
    id. `doc_id` is the only input column in the output.
    """
    return queries.tokenise(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage to read."""
    docs = queries.read_documents(spark, sf_dir)
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        with previous_workspace:
            current_workspace = Workspace(spark)
            docs = current_workspace.materialize(stage(spark, docs, sf_dir))
        previous_workspace = current_workspace
    return docs
