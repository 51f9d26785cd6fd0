"""The main text of web pages, chosen block by block by a trained labeller.

A null, empty or textless page, or one without an article, gives an empty
text.  Broken markup is read as browsers do in the common cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.block_labeller import Labeller, trained_labeller, vectors
from ledgerlens.llm.html_blocks import blocks
from ledgerlens.llm.tables import read_table

# Pages labelled side by side, of like length, and the most blocks that these may hold with padding.
TOGETHER = 256
MOST_BLOCKS = 50_000


def main_texts(pages: list[str], labeller: Labeller) -> list[str]:
    """The main text of each page: article blocks in page order, joined by one space."""
    parsed = [blocks(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((k for k, page in enumerate(parsed) if page), key=lambda k: len(parsed[k]))
    while order:
        take = max(1, min(TOGETHER, MOST_BLOCKS // len(parsed[order[-1]])))
        order, group = order[:-take], order[-take:]
        scores = labeller.scores([vectors(parsed[k]) for k in group])
        for k, column in zip(group, scores.T):
            texts[k] = " ".join(block.text for block, score in zip(parsed[k], column) if score > 0)
    return texts


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and its number of code points."""
    labeller = trained_labeller()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 1000 + 1):
                rows = batch.iloc[part]
                found = main_texts(rows["html"].tolist(), labeller)
                yield pd.DataFrame({"page_id": rows["page_id"].to_numpy(), "url": rows["url"].to_numpy(),
                                    "text": found, "n_chars": [len(text) for text in found]})

    return (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in ``folder``."""
    return extract_text(read_table(spark, folder, "pages"))
