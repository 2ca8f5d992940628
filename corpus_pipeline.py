"""From raw documents to packed training sequences: filter, deduplicate three ways, and pack.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where ``TABLES`` is the directory
containing ``documents.parquet``. Each intermediate stage is written to the shared scratch directory
before the next one reads it, so losing an executor only recomputes part of one stage. After a stage
is written, its temporary tables and the previous stage's output are deleted to limit disk usage.
"""

import argparse
import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.exact_dedup import drop_exact_duplicates
from ledgermart.llm.groups import unpack_row
from ledgermart.llm.near_dedup import drop_near_duplicates
from ledgermart.llm.quality_rules import drop_low_quality
from ledgermart.llm.queries import pack_for_training, read_documents
from ledgermart.llm.substring_dedup import remove_repeated_passages
from ledgermart.session import build_session
from ledgermart.sources import files, scratch

logger = logging.getLogger(__name__)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    retained_docs = deduplicated.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return unpack_row(retained_docs, text="text", n_chars=n_chars)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is empty if every row is dropped."""
    return run_and_write_corpus(spark, sf_dir, scratch.scratch_path(spark, "packed"))


def run_and_write_corpus(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages and write the final result to ``output``, which must not exist yet."""
    if files.exists(spark, output):
        raise FileExistsError(f"{output} exists already.")
    docs = read_documents(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for stage_number, (stage_name, stage) in enumerate(STAGES, start=1):
            # The previous stage's output is deleted when this block exits.
            with cleanup_stack.pop_all():
                stage_dir = output
                if stage_number < len(STAGES):
                    stage_dir = cleanup_stack.enter_context(
                        scratch.transient_folder(spark)
                    )
                with scratch.scratch_scope(spark):
                    result = stage(spark, docs, sf_dir)
                    docs = scratch.store_table(result, stage_dir, release_shuffles=True)
            logger.info("%s gave %d rows", stage_name, docs.count())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        run_and_write_corpus(spark, args.tables, args.output)
    finally:
        scratch.release_scratch(spark)


if __name__ == "__main__":
    main()
