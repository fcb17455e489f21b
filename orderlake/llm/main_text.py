"""Main text extraction from web pages using shallow features of their text blocks.

Content blocks and their neighbours have high word counts and low link density (Kohlschütter,
Fankhauser and Nejdl, "Boilerplate Detection Using Shallow Text Features", WSDM 2010). Reader
comments have the same profile, so each block also records the type of its enclosing element. A
decision tree combines both sets of features.

Only block segmentation runs in Python. Pages are independent, so extraction needs no shuffle.
"""

from importlib.resources import files

import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    get,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlake.llm import decision_tree
from orderlake.llm.decision_tree import Tree
from orderlake.llm.expressions import bind, evaluate_once
from orderlake.llm.html_blocks import BLOCKS_TYPE, text_blocks

_BLOCK_FEATURES = [
    "words",
    "link_words",
    "heading",
    "in_article",
    "in_header",
    "in_furniture",
]
_PAGES_PER_BATCH = 256


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled dataset of hand-labelled blocks from typical page layouts."""
    with files(__package__).joinpath("data/labelled_blocks.csv").open("rb") as source:
        return spark.createDataFrame(pyarrow.csv.read_csv(source))


def fit_block_tree(
    labelled: DataFrame,
    max_depth: int = 8,
    min_samples_leaf: int = 2,
    max_training_rows: int = 100_000,
) -> Tree:
    """Fit a block classifier on data with the :func:`labelled_blocks` schema.

    Rows with nulls are dropped. Blocks are ordered by ``position`` within ``page``, and ``content``
    is the label. At most ``max_training_rows`` rows are sampled by hash. With no training rows,
    the tree classifies every block as boilerplate.
    """
    block_struct = struct(
        "position", *_BLOCK_FEATURES, col("content").cast("boolean").alias("content")
    )
    pages = (
        labelled.dropna(subset=["page", "position", "content", *_BLOCK_FEATURES])
        .groupBy("page")
        .agg(sort_array(collect_list(block_struct)).alias("blocks"))
    )

    def build_example(block: Column, index: Column) -> Column:
        features = _build_features(col("blocks"), index, col("marks_article"))
        feature_cols = (
            value.cast("double").alias(name) for name, value in features.items()
        )
        return struct(
            block["position"].alias("position"),
            block["content"].alias("content"),
            *feature_cols,
        )

    flagged_pages = pages.withColumn(
        "marks_article", evaluate_once(_has_article_markup(col("blocks")))
    )
    examples = flagged_pages.select("page", inline(transform("blocks", build_example)))
    sampled = examples.orderBy(xxhash64("page", "position")).limit(max_training_rows)
    training_table = sampled.drop("page", "position").toArrow()
    columns = {
        name: training_table[name].to_numpy() for name in training_table.column_names
    }
    labels = columns.pop("content")
    # Force the root split: pages with and without article markup need different features, which
    # a greedy split on a small training set would not discover.
    return decision_tree.grow_tree_from_split(
        "marks_article", 0.5, columns, labels, max_depth, min_samples_leaf
    )


def with_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, in page order, one per line.

    ``text`` is empty for null or empty pages and for pages with no content blocks. Malformed HTML
    is parsed on a best-effort basis, and there is no page size limit. All rows are preserved,
    including duplicates, an existing ``text`` column is replaced, and empty input returns no rows.
    ``tree`` defaults to one fitted on :func:`labelled_blocks`.
    """
    if tree is None:
        tree = fit_block_tree(labelled_blocks(pages.sparkSession))
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_TYPE))

    @arrow_udf(BLOCKS_TYPE)
    def parse_blocks(html: pa.Array) -> pa.Array:
        batches = (
            html[start : start + _PAGES_PER_BATCH]
            for start in range(0, len(html) + 1, _PAGES_PER_BATCH)
        )
        return pa.concat_arrays(
            [
                pa.array(map(text_blocks, batch.to_pylist()), arrow_type)
                for batch in batches
            ]
        )

    def extract_content(blocks: Column, has_article: Column) -> Column:
        def is_content(_: Column, index: Column) -> Column:
            return decision_tree.predict(
                tree, _build_features(blocks, index, has_article)
            )

        return array_join(F.filter(blocks, is_content)["text"], "\n")

    text = bind(
        parse_blocks(make_valid_utf8("html")),
        lambda blocks: bind(
            _has_article_markup(blocks),
            lambda has_article: extract_content(blocks, has_article),
        ),
    )
    return pages.withColumn("text", text)


def _has_article_markup(blocks: Column) -> Column:
    """Return whether the page's markup explicitly identifies its article."""
    return exists(blocks, lambda block: block["in_article"] > block["in_furniture"])


def _build_features(
    blocks: Column, index: Column, has_article: Column
) -> dict[str, Column]:
    current_block = blocks[index]
    features = {
        name: current_block[name]
        for name in ("in_furniture", "in_article", "in_header", "heading")
    }
    features["marks_article"] = has_article.cast("int")
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        block = get(blocks, index + offset)
        density = try_divide(block["link_words"], block["words"])
        features[f"{prefix}link_density"] = coalesce(density, lit(0.0))
        features[f"{prefix}words"] = coalesce(block["words"], lit(0))
    return features
