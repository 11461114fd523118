"""Corpus-level queries for each operator. A corpus folder stores its tables as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from cartlake.llm.decontamination import contamination_report
from cartlake.llm.html_extraction import extract_main_text
from cartlake.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from cartlake.llm.line_templates import drop_template_lines
from cartlake.llm.mixing import Mixture, SizedCorpus, mix_sources
from cartlake.llm.pii import Tagger, find_personal_data, format_spans
from cartlake.llm.pii_patterns import PATTERN_KINDS
from cartlake.llm.quality_classifier import QualityModel
from cartlake.llm.quality_rules import BASE_RULES, assess_quality
from cartlake.llm.secret_scan import SecretFilter, scan_secrets
from cartlake.llm.token_store import TokenStore
from cartlake.sources.scratch import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing host-level boilerplate and non-content elements."""
    return extract_main_text(read_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 85% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items each document contains, allowing edits to 10% of an item's characters."""
    return contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def standard_mixture(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), size_factor: float = 1.5
) -> Mixture:
    """Build a mixture of ``size_factor`` times the corpus word count, cycling ``weights`` over the sources in order."""
    corpus = SizedCorpus.of(docs)
    sizes = corpus.source_sizes
    return mix_sources(
        corpus,
        dict(zip(sizes, cycle(weights))),
        size_factor * sum(sizes.values()),
        max_epochs=2,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count in the standard mixture, along with its source's size and target."""
    return standard_mixture(read_table(spark, folder, "documents")).usage()


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Predict a quality score and label for each document, holding out 25% of the ids for evaluation."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = QualityModel.fit(
        docs, labels.filter(~held_out).select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = assess_quality(read_table(spark, folder, "documents"))
    failed_rules = concat_ws(",", "broken_rules").alias("broken_rules")
    return assessed.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def personal_data_report(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Report PII per document: pattern match counts and hash, plus all spans. Fits the tagger on ``annotated``."""
    spans = col("pattern_spans")
    counts = [
        (size(spans) - size(array_remove(spans["kind"], kind))).cast("long")
        for kind in PATTERN_KINDS
    ]
    return find_personal_data(docs, Tagger.fit(annotated)).select(
        "doc_id",
        *[
            count.alias(f"n_{kind}")
            for count, kind in zip(counts, PATTERN_KINDS, strict=True)
        ],
        sha2(format_spans(spans), 256).alias("base_sha256"),
        format_spans(concat(spans, "tagged_spans")).alias("spans"),
    )


def token_store_report(docs: DataFrame, folder: str) -> DataFrame:
    """Write a token store to ``folder``, then read back each document's offset, token count and checksum."""
    stored = TokenStore.write(docs, folder).documents()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into a scratch token store and return its report."""
    return token_store_report(
        read_table(spark, folder, "documents"), scratch_folder(spark, "tokens")
    )


def secret_report(docs: DataFrame, labeled_candidates: DataFrame) -> DataFrame:
    """Score secret candidates with a random forest fitted on ``labeled_candidates``, using ``source`` as the path."""
    return scan_secrets(docs, SecretFilter.fit(labeled_candidates), path="source")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated passages, and lines whose template occurs in at least three documents."""
    return drop_template_lines(read_table(spark, folder, "documents"))
