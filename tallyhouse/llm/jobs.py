"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import find_jaccard_components
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tallyhouse.llm.quality_rules import fit_ngram_model, evaluate_quality
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.text_stats import TextStats
from tallyhouse.llm.training import get_quality_labels
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, label_pages

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and whether it passes the fixed rules and the n-gram model."""
    docs = _read_document_texts(spark, data_dir)
    evaluated = evaluate_quality(
        docs, fit_ngram_model(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select(
        "doc_id", *TextStats._fields, "base_failed", "kept", "probability"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of seven folds."""
    return score_texts(_read_document_texts(spark, data_dir), _fold_id(7) != 2, order=3)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        _read_document_texts(spark, data_dir),
        resolve_tokenizer_path(tokenizer_dir),
        end_id=EOS_TOKEN_ID,
        capacity=4096,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes, returning removal counts and a digest of each remaining text."""
    deduplicated = remove_repeated_bytes(
        _read_document_texts(spark, data_dir), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        _digest("kept"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, excluding duplicates and earlier snapshots of other conversations."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a reputation computed from its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, label_pages(pages), URL_RULES)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return find_jaccard_components(
        _read_document_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from a benchmark item, and hash the matching item ids."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=13,
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 20 words, returning removal counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, data_dir), min_words=20
    )
    normalised_text = F.trim(F.regexp_replace("kept", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _digest(normalised_text.cast("binary"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a positive-unlabelled quality classifier trained on four of five folds."""
    docs = _read_document_texts(spark, data_dir).withColumn(
        "held_out", _fold_id(5) == 0
    )
    positive_labels = get_quality_labels(read_table(spark, data_dir, "labels")).where(
        "good"
    )
    scored = score_quality(
        docs, fit_quality_classifier(docs.where("NOT held_out"), positive_labels)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _digest(column: Column | str) -> Column:
    return F.sha2(F.coalesce(column, F.lit(b"")), 256).alias("kept_sha256")
