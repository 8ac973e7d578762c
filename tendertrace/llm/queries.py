"""Queries that run each operator with its production settings on the full tables in a corpus folder."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.llm.decontamination import find_contamination
from tendertrace.llm.exact_dedup import find_exact_duplicates
from tendertrace.llm.html_extraction import extract_main_text, fit_extractor
from tendertrace.llm.language_id import fit_language_model, identify_languages
from tendertrace.llm.license_model import fit_license_model
from tendertrace.llm.licenses import scan_licenses
from tendertrace.llm.lm_scoring import score_documents
from tendertrace.llm.mixing import MixConfig, plan_mix
from tendertrace.llm.page_layouts import generate_labelled_pages
from tendertrace.llm.simhash import find_near_duplicates
from tendertrace.llm.tables import in_fold
from tendertrace.llm.text import or_empty
from tendertrace.llm.toxicity import fit_toxicity_model, score_toxicity
from tendertrace.llm.url_filter import ALLOW, BLOCK, judge_urls, create_rules_df

TRAINING_MIX = MixConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def sql_definitions() -> dict[str, str]:
    """Load the equivalent DuckDB SQL for the queries expressible in plain SQL, keyed by function name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).with_name("sql").glob("*.sql")
    }


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with an extractor trained on the built-in layouts."""
    return extract_main_text(
        read_table(spark, folder, "pages"),
        fit_extractor(generate_labelled_pages(spark)),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's exact-duplicate group. The checksum is reported but not used for grouping."""
    docs = read_table(spark, folder, "documents").withColumn(
        "text_sha256", F.sha2(or_empty("text"), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_table(spark, folder, "documents"), TRAINING_MIX)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability and perplexity, holding out one of seven folds from training."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=in_fold(7, 2)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return judge_urls(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license declared in each document, or ``unknown``."""
    return scan_licenses(
        read_table(spark, folder, "documents"), fit_license_model(spark)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document contains the item."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
