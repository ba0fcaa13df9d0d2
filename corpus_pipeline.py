"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of name. Every stage operates on full texts,
drops rows with a null ``doc_id``, and returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.llm import byte_bpe, chunk_dedup, decontamination, quality, simhash
from ledgerlog.llm.queries import (
    BYTE_RANKS,
    read_corpus_table,
    round_trip_digests,
    tokenizer_file,
)
from ledgerlog.llm.tasks import register_run_manifest, load_or_compute
from ledgerlog.session import build_session
from ledgerlog.workspace import new_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target.

    Null and blank texts are dropped unless they resemble the good documents. Duplicate rows are
    kept or dropped together, and sampling ties are broken by the smaller id. If no document is
    labelled good, all documents are kept.
    """
    return quality.drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null and blank texts count as duplicates of each other. At most one copy of a row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages and drop any document that becomes empty.

    The first occurrence, by smallest id, is kept. Texts that were already null or empty are
    unchanged. Duplicate rows are trimmed identically and are not matched against each other.
    """
    return chunk_dedup.deduplicate_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null and empty texts are kept, null benchmark items match nothing, and duplicate rows are kept
    or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and the decoded text.

    Null or empty texts produce no ids. Duplicate rows each produce an output row.
    """
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS))
    return round_trip_digests(
        byte_bpe.encode_documents(docs, ranks, decode=True), "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each output under its stage name.

    Reusing an earlier run's ``output_dir`` resumes after its completed stages. The default is a
    new directory under the cluster's shared scratch directory.

    Raises:
        ValueError: If the earlier run used different input tables or stages.
    """
    docs = read_corpus_table(spark, sf_dir)
    if output_dir:
        paths = (
            f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
        )
        register_run_manifest(spark, output_dir, paths, dict(STAGES))
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder to write to, or to resume in"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)


if __name__ == "__main__":
    main()
