"""From raw documents to packed training sequences: filter by quality, remove three kinds of repetition, then pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
materialized as Parquet, so no stage is recomputed and a lost executor only requires rerunning part of one stage.
All stages except the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from dimwright.llm.exact_dedup import drop_exact_duplicates
from dimwright.llm.frames import exclude_doc_ids
from dimwright.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from dimwright.llm.packing import assemble_sequences, pack_pieces, choose_stream_count
from dimwright.llm.quality import score_quality
from dimwright.llm.queries import build_document_pieces, read_training_labels
from dimwright.llm.substring_dedup import find_repeats, remove_repeats
from dimwright.session import build_session
from dimwright.sources.scratch import materializes_result, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty. Rows sharing an id are all dropped if any is rejected; rows with a null id are kept.
    """
    return exclude_doc_ids(
        docs,
        score_quality(docs, read_training_labels(spark, sf_dir)).where("NOT accepted"),
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs, find_similarity_classes(docs))


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document and recompute ``n_chars``.

    Documents with all their words removed are dropped. Null text becomes empty. Rows with a null id keep all passages.
    """
    deduplicated = remove_repeats(docs, find_repeats(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduplicated.select(
        [
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and assign each piece, with its packed ``ids``, an offset in a 2,048-token sequence.

    Null or empty text yields only the EOS token; long text is split into pieces. Null and duplicate ids are included.
    """
    packed = pack_pieces(build_document_pieces(docs), choose_stream_count(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("ngram_jaccard_join", deduplicate_fuzzy),
    ("substring_dedup", remove_duplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing each intermediate result once the next is written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materializes_result(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="The folder with documents.parquet and labels.parquet."
    )
    parser.add_argument("output", help="A new folder for the sequences.")
    args = parser.parse_args()
    assemble_sequences(
        run_pipeline(build_session("corpus pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
