"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
corpus directory, which contains ``documents.parquet`` and ``benchmark.parquet``. Every stage reads the full text,
treats a null id like any other id, preserves all input columns (including extra ones, regardless of name), and
returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tendertrace import __version__
from tendertrace.jobs.receipts import CountedRows, ResumableRun
from tendertrace.llm.decontamination import drop_contaminated
from tendertrace.llm.exact_dedup import drop_exact_duplicates
from tendertrace.llm.language_id import fit_language_model, filter_by_language
from tendertrace.llm.mixing import mix_sources
from tendertrace.llm.queries import TRAINING_MIX, read_table
from tendertrace.llm.simhash import drop_near_duplicates
from tendertrace.session import create_session
from tendertrace.sources.files import write_parquet
from tendertrace.workspace import stage


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not clearly in one of the labelled languages.

    Rows without ``lang`` are classified like any other, and duplicate rows are all kept or all dropped. If no
    row has a ``lang``, there are no known languages and the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts without words form a single cluster. Identical rows are all kept or all dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        shingle_words=5,
        min_containment=0.8,
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, meets its target. Adds ``epoch``.

    Null and empty texts count as zero words. Duplicate rows are counted individually and sampled identically.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]
# Stage dependencies other than the input documents and the stage's own code: side tables and settings.
_SIDE_TABLES = {"benchmark_decontamination": ["benchmark"]}
_SETTINGS = {"source_mixing": TRAINING_MIX}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus. Each result is written as Parquet to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def run_and_save_stages(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but write each stage's output to ``<stage>.parquet`` in ``output_dir`` and log its row count.

    A rerun resumes after the last fully written stage. A stage and all downstream stages are also recomputed
    if its input files, its function in this module, the mix settings or the library version have changed.
    """

    def write_stage(
        stage_fn: Callable, input_path: str, output_path: str
    ) -> CountedRows:
        written_df = write_parquet(
            stage_fn(spark, spark.read.parquet(input_path), corpus_dir), output_path
        )
        return written_df, {"n_rows": written_df.count()}

    input_path = f"{corpus_dir}/documents.parquet"
    for name, stage_fn in STAGES:
        runner = ResumableRun(
            spark,
            output_dir,
            repr((__version__, inspect.getsource(stage_fn), _SETTINGS.get(name))),
        )
        inputs = [
            input_path,
            *(f"{corpus_dir}/{table}.parquet" for table in _SIDE_TABLES.get(name, ())),
        ]
        output_path = f"{output_dir}/{name}.parquet"
        runner.stage(
            name,
            inputs,
            [f"{name}.parquet"],
            partial(write_stage, stage_fn, input_path, output_path),
        )
        input_path = output_path
    return spark.read.parquet(input_path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix. Run it again to resume."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's result; the mix is source_mixing.parquet",
    )
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = create_session()
    run_and_save_stages(spark, args.corpus, args.output)
    spark.stop()


if __name__ == "__main__":
    main()
