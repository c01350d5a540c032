"""Extract the main content of web pages with a graphical model over each page's DOM.

Each node is classified as boilerplate, an article wrapper, or content. Parent-child potentials
propagate evidence: a one-word paragraph is kept because its siblings are prose, and a
well-written reader comment is dropped because of its container. A block is kept if its marginal
probability of being content exceeds a threshold. Pages are processed in their input partitions, with no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equipoise.llm.arrays import text_blocks
from equipoise.llm.frames import limit_arrow_batch_size, string_or_empty
from equipoise.llm.page_features import CONTENT, EDGE_KINDS, STATES, PageForest
from equipoise.llm.tree_model import TreeModel, fit_tree_model


def fit_content_model(
    labelled_df: DataFrame,
    sample_rows: int = 1000,
    penalty: float = 0.5,
    steps: int = 120,
) -> TreeModel:
    """Fit the model on up to `sample_rows` rows of `html` and its main `text`, sampled by hash.

    A block is labelled as content if it equals a line of the text. Rows with a null in either column are
    ignored. Raises `ValueError` if no rows remain.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    sample = valid_df.orderBy(F.xxhash64("html", "text")).limit(sample_rows).collect()
    if not sample:
        raise ValueError("there is no labelled page to learn from")
    forest = PageForest([row.html for row in sample])
    states = forest.states([row.text for row in sample])
    return fit_tree_model(
        forest.trees,
        forest.features(),
        states,
        (EDGE_KINDS, len(STATES)),
        penalty,
        steps,
    )


def extract_main_text(
    pages_df: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its length in code points (`n_chars`) for each page.

    The text consists of the blocks whose content probability exceeds `threshold`, in document order, one per
    line. Character references are decoded, and whitespace within a block is collapsed. The text is
    empty if the page is null, empty or has no content.
    """

    @F.arrow_udf("string")
    def extract_text(html_pages: pa.Array) -> pa.Array:
        texts = []
        for block in text_blocks(html_pages):
            forest = PageForest(html_pages[block].to_pylist())
            state_probs, _ = model.marginals(forest.trees, forest.features())
            texts.append(
                pa.array(forest.join(state_probs[:, CONTENT] > threshold), pa.string())
            )
        return pa.concat_arrays(texts)

    text_col = extract_text(F.make_valid_utf8(string_or_empty("html")))
    extracted_df = limit_arrow_batch_size(pages_df).select(
        "page_id", "url", text_col.alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
