"""Main text extraction from web pages, using boosted trees over DOM nodes and hierarchical decoding.

The model scores each node with the log odds that it contains main text. Independent predictions can
be inconsistent, such as a long paragraph kept inside a rejected sidebar. Decoding finds the most
likely labelling in which every kept node has a kept parent.

Extraction needs no shuffle. Only the fixed-size model is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from quayside.llm.batches import slice_texts_by_bytes
from quayside.llm.boosting import BoostedTrees
from quayside.llm.dom import Forest
from quayside.llm.layouts import compose_page
from quayside.llm.tables import to_utf8_bytes

# HTML expands to far more feature values than it has bytes, so use smaller batches than for plain text.
_HTML_BATCH_BYTES = 512 << 10


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 3000, first_seed: int = 0
) -> DataFrame:
    """Generate synthetic pages in varied layouts, as an `html` column with the main text labelled."""

    @arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(map(compose_page, seeds.to_pylist()), pa.string())

    return spark.range(first_seed, first_seed + n_pages).select(
        generate_html("id").alias("html")
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 3000, nodes_per_page: int = 30
) -> BoostedTrees:
    """Fit the model on pages whose `html` marks its main text with the attribute `dom.LABEL_ATTRIBUTE`.

    Samples up to `nodes_per_page` nodes from each of up to `max_pages` pages. Sampling is hash-based, so
    training is deterministic. Hand-labelled pages can be used alone or with `generate_synthetic_pages`.
    """

    def sample_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_bytes(batch["html"], _HTML_BATCH_BYTES)
        ):
            forest = Forest(
                html.decode(errors="replace") for html in chunk["html"].to_pylist()
            )
            rows = np.column_stack((forest.labels(), forest.features()))
            pages = zip(
                chunk["draw"].to_pylist(),
                np.split(rows, np.flatnonzero(np.diff(forest.page)) + 1),
            )
            sampled_nodes = (
                np.random.default_rng(abs(seed)).permutation(nodes)[:nodes_per_page]
                for seed, nodes in pages
            )
            buffers = [nodes.tobytes() for nodes in sampled_nodes]
            yield pa.record_batch(
                {
                    "draw": chunk["draw"],
                    "cells": buffers,
                    "width": [rows.shape[1]] * len(buffers),
                }
            )

    pages = labelled_pages.select(
        xxhash64("html").alias("draw"), to_utf8_bytes("html").alias("html")
    )
    sample = (
        pages.orderBy("draw")
        .limit(max_pages)
        .repartition(labelled_pages.sparkSession.sparkContext.defaultParallelism)
    )
    examples = (
        sample.mapInArrow(sample_examples, "draw long, cells binary, width long")
        .toArrow()
        .sort_by("draw")
    )
    if not examples:
        raise ValueError("There are no pages to train on")
    rows = np.frombuffer(b"".join(examples["cells"].to_pylist()), np.float32).reshape(
        -1, examples["width"][0].as_py()
    )
    return BoostedTrees.fit(rows[:, 1:], rows[:, 0])


def decode_hierarchy(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the keep mask that maximises the sum of `log_odds`, subject to every kept node having a kept parent.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = []
    for node, (parent, gain) in enumerate(zip(parents, gains)):
        keep_mask.append(gain > 0 and (parent == node or keep_mask[parent]))
    return keep_mask


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each page."""
    forest = Forest(pages)
    keep_mask = decode_hierarchy(
        forest.parent.tolist(), model.log_odds(forest.features()).tolist()
    )
    blocks = [[] for _ in pages]
    for page_index, text, is_kept in zip(forest.page.tolist(), forest.texts, keep_mask):
        if text and is_kept:
            blocks[page_index].append(text)
    return list(map(" ".join, blocks))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `text` column with the article and title from each row's full `html`, with boilerplate removed.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space
    in document order. Null or empty HTML and pages without main text produce an empty string.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        chunks = (
            htmls[row_slice].to_pylist()
            for row_slice in slice_texts_by_bytes(htmls, _HTML_BATCH_BYTES)
        )
        text_chunks = (
            predict_main_texts([html.decode(errors="replace") for html in chunk], model)
            for chunk in chunks
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in text_chunks])

    return pages.withColumn("text", extract_text(to_utf8_bytes("html")))
