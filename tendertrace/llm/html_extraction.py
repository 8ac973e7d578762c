"""Extract the main text of web pages with a graphical model over their DOM trees.

Pages are parsed and scored within their input partitions, so no shuffle is needed.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.dom import Page
from tendertrace.llm.tables import limit_batch_bytes, uniform
from tendertrace.llm.text import or_empty
from tendertrace.llm.tree_model import (
    CONTENT,
    TABLE_WIDTH,
    Forest,
    TreeModel,
    build_node_table,
    label_nodes,
)

_NODES_PER_BATCH = 10_000


def fit_extractor(labelled_df: DataFrame, max_pages: int = 1_000) -> TreeModel:
    """Train on at most ``max_pages`` rows of ``html`` labelled with their main ``text``, one block per line.

    A null text means the page has no main text. Raises ``ValueError`` if there are no pages to train on.
    """

    def build_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = zip(map(Page, batch.html), batch.text)
            rows = [
                (build_node_table(page).ravel(), label_nodes(page, text))
                for page, text in pages
            ]
            yield pd.DataFrame(rows, columns=["nodes", "states"])

    valid_df = labelled_df.where("html IS NOT NULL").select(
        "html", or_empty("text").alias("text")
    )
    sample_key = uniform("html", "text")
    sample_df = (
        valid_df.where(sample_key * valid_df.count() < max_pages)
        .orderBy(sample_key)
        .limit(max_pages)
    )
    examples = (
        sample_df.mapInPandas(build_examples, "nodes array<int>, states array<int>")
        .toArrow()
        .to_pandas()
    )
    if examples.empty:
        raise ValueError("there is no labelled page to learn from")
    return TreeModel.fit(
        (nodes.reshape(-1, TABLE_WIDTH), states)
        for nodes, states in examples.to_numpy()
    )


def _batch_pages(pages: Iterator[Page]) -> Iterator[list[Page]]:
    batch, n_nodes = [], 0
    for page in pages:
        batch.append(page)
        n_nodes += len(page.nodes)
        if n_nodes >= _NODES_PER_BATCH:
            yield batch
            batch, n_nodes = [], 0
    if batch:
        yield batch


def predict_main_texts(
    pages: list[Page], model: TreeModel, min_probability: float = 0.5
) -> list[str]:
    """Return each page's blocks with a marginal content probability of at least ``min_probability``, one per line."""
    state_probs, _ = model.marginals(Forest([build_node_table(page) for page in pages]))
    content_mask = iter((state_probs[:, CONTENT] >= min_probability).tolist())
    return [
        "\n".join(
            node.text
            for node, is_content in zip(page.nodes, content_mask)
            if is_content and node.text
        )
        for page in pages
    ]


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for every row, including duplicates.

    Pages are parsed in full regardless of length or nesting depth. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined by newlines; ``<br>`` also ends a block. ``min_probability``
    is inclusive. Null HTML and boilerplate-only pages produce empty text. Invalid UTF-8 is replaced with U+FFFD.
    Null ids and URLs are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """

    def extract(html: pd.Series) -> pd.Series:
        batches = _batch_pages(map(Page, html))
        return pd.Series(
            [
                text
                for batch in batches
                for text in predict_main_texts(batch, model, min_probability)
            ],
            dtype=object,
        )

    limit_batch_bytes(pages.sparkSession)
    text = F.pandas_udf(extract, "string")(F.make_valid_utf8("html"))
    extracted_df = pages.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
