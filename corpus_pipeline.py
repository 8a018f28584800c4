"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages but the last return the ``documents`` columns; extra columns are dropped to avoid name
collisions. Nulls in ``lang``, ``source`` and ``n_chars`` pass through, text is never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.frames import scratch_tables, materialise
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import EOS_TOKEN_ID, read_table, resolve_tokenizer_path
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_rules import fit_ngram_model, evaluate_quality
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    Rows are evaluated independently, so duplicates and rows with a null id are kept if their text passes.
    """
    model = fit_ngram_model(docs, read_table(spark, sf_dir, "labels"))
    return _select_document_columns(
        evaluate_quality(_select_document_columns(docs), model).where("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, Jaccard threshold 0.8) and keep the smallest id in each cluster.

    Null and empty texts never match and are kept. Rows with a null id are dropped, and duplicate ids resolve to the
    row with the maximum text value.
    """
    return _select_document_columns(
        drop_near_duplicates(
            _select_document_columns(docs), shingle_words=5, threshold=0.8
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged. Rows with a null id are
    dropped, and duplicate ids resolve to the row with the maximum text value.
    """
    deduplicated = remove_repeated_passages(
        _select_document_columns(docs), min_words=20
    ).where("n_removed = 0 OR n_removed < n_words")
    updates = {
        "text": F.col("kept"),
        "n_chars": F.expr("if(n_removed > 0, length(kept), n_chars)"),
    }
    return _select_document_columns(
        deduplicated.withColumns(
            {name: value for name, value in updates.items() if name in docs.columns}
        )
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% covered by 13-grams from the benchmark.

    Rows are evaluated independently, so duplicates and rows with a null id are kept if uncontaminated. Null and empty
    texts count as uncontaminated.
    """
    flagged = find_contamination(
        _select_document_columns(docs),
        read_table(spark, sf_dir, "benchmark"),
        window=13,
        min_percent=5,
    )
    return _select_document_columns(flagged.where("NOT contaminated"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the segments with their token ids.

    Null or empty text yields only the EOS token. Rows with a null id are dropped, and duplicate ids resolve to the
    row with the maximum text value.
    """
    segments = pack_documents(
        docs, resolve_tokenizer_path(), end_id=EOS_TOKEN_ID, capacity=4096
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage for the next stage to read."""
    df = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    with scratch_tables(spark) as checkpoint:
        for stage in upstream_stages:
            df = checkpoint(stage(spark, df, sf_dir))
        return materialise(final_stage(spark, df, sf_dir))


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
