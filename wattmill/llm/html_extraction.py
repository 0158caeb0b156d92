"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, pmod, xxhash64

from wattmill.errors import NoTrainingRowsError
from wattmill.llm.buffers import as_list, split_arrays_by_bytes, split_batches_by_bytes
from wattmill.llm.corpus import broadcast_with_code, valid_utf8_text
from wattmill.llm.dom import BOILERPLATE_HINTS, DomForest, NodeHint
from wattmill.llm.dom_features import compute_node_features
from wattmill.llm.page_layouts import compose_page
from wattmill.sources import filesystem
from wattmill.sources.workspace import (
    materialized,
    new_scratch_path,
    scratch_scope,
    ship_package,
)

SAMPLE_PAGES = 100
SYNTHETIC_PAGES = 1100
MAX_EXAMPLE_BYTES = 200_000
EXAMPLES_PER_TASK = 200
PARSE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class DecisionTree:
    """A decision tree stored as arrays indexed by node id. Both children of a leaf point to the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class NodeModel:
    """Boosted trees that predict whether a DOM node contains main text, in a form executors can evaluate."""

    trees: tuple[DecisionTree, ...]
    depth: int

    @classmethod
    def fit(cls, examples: DataFrame, rounds: int = 32, depth: int = 6) -> "NodeModel":
        """Train on pages with ``html`` and ``main_text`` columns, the latter holding one block per line."""
        ship_package(examples.sparkSession)
        with scratch_scope():
            examples = materialized(
                examples.select(
                    *(
                        valid_utf8_text(name).alias(name)
                        for name in ("html", "main_text")
                    )
                )
            )
            if not (count := examples.count()):
                raise NoTrainingRowsError("There are no example pages to learn from.")
            # Boosting is sensitive to partitioning, so partition by content alone to keep it deterministic.
            partitioned = examples.repartitionById(
                -(-count // EXAMPLES_PER_TASK), F.hash("html")
            )
            partitioned = partitioned.sortWithinPartitions("html")
            nodes = partitioned.mapInArrow(
                _label_nodes, "label double, features array<float>"
            )
            nodes = nodes.withColumn(
                "features", array_to_vector("features")
            ).checkpoint()
            classifier = GBTClassifier(
                maxIter=rounds,
                maxDepth=depth,
                stepSize=0.3,
                minInstancesPerNode=20,
                seed=42,
            )
            return cls.of(
                classifier.setFeatureSubsetStrategy("0.5").fit(nodes),
                examples.sparkSession,
            )

    @classmethod
    def of(cls, gbt_model: GBTClassificationModel, spark: SparkSession) -> "NodeModel":
        """Convert an MLlib GBT model by saving it and reading back its node table."""
        path = new_scratch_path(spark)
        gbt_model.save(path)
        nodes = spark.read.parquet(filesystem.join(path, "data")).select(
            "treeID", "nodeData.*"
        )
        nodes = sorted(nodes.collect(), key=lambda node: node.id)
        trees = []
        for tree_id, weight in enumerate(gbt_model.treeWeights):
            rows = [
                (
                    (
                        node.split.featureIndex,
                        node.split.leftCategoriesOrThreshold[0],
                        (node.leftChild, node.rightChild),
                        0,
                    )
                    if node.leftChild >= 0
                    else (0, 0.0, (node.id, node.id), 2 * weight * node.prediction)
                )
                for node in nodes
                if node.treeID == tree_id
            ]
            trees.append(DecisionTree(*map(np.array, zip(*rows))))
        return cls(tuple(trees), gbt_model.getMaxDepth())

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each column of ``features``."""
        count = features.shape[1]
        columns, total = np.arange(count), np.zeros(count)
        for tree in self.trees:
            node_ids = np.zeros(count, np.int64)
            for _ in range(self.depth):
                goes_right = (
                    features.take(tree.feature[node_ids] * count + columns)
                    > tree.threshold[node_ids]
                )
                node_ids = tree.children.take(2 * node_ids + goes_right)
            total += tree.log_odds[node_ids]
        return total


def extract_main_text(pages: DataFrame, model: NodeModel) -> DataFrame:
    """Add a ``text`` column with the article blocks extracted from the full ``html``, one per line.

    Null or empty pages, and pages without an article, yield an empty string. Malformed or truncated
    markup is parsed on a best-effort basis. Rows are processed independently, so duplicates and nulls
    in other columns pass through.
    """
    broadcast_model = broadcast_with_code(pages.sparkSession, model)

    @arrow_udf("string")
    def main_text(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sources in split_arrays_by_bytes(arrays, PARSE_BATCH_BYTES):
            forest = DomForest(as_list(sources))
            selected = decode_node_labels(
                forest, broadcast_model.value.log_odds(compute_node_features(forest))
            )
            yield pa.array(forest.joined(selected), pa.string())

    return pages.withColumn("text", main_text(valid_utf8_text("html")))


def decode_node_labels(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node selection that is consistent with the tree structure.

    A selected node's parent must be selected, and a selected element must have a selected child. A
    bottom-up pass computes the best gain from selecting each node, and a top-down pass assigns the labels.
    """
    parents = forest.parent.tolist()
    gains = log_odds.tolist()
    is_text = (forest.chars > 0).tolist()
    best_gain = [-np.inf] * len(forest)
    best_child = [-1] * len(forest)
    for node in reversed(range(len(forest))):
        if not is_text[node] and best_gain[node] < 0:
            gains[node] += best_gain[node]
        gain, parent = gains[node], parents[node]
        if parent != node:
            if gain > 0:
                gains[parent] += gain
            if gain > best_gain[parent]:
                best_gain[parent], best_child[parent] = gain, node
    is_candidate = (np.array(gains) > 0) | (
        np.array(best_child)[forest.parent] == np.arange(len(forest))
    )
    return forest.above(~is_candidate) == 0


def build_training_examples(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    composed_pages: int = SYNTHETIC_PAGES,
) -> DataFrame:
    """Build training examples for an unlabelled crawl from pseudo-labelled and synthetic pages.

    At most ``sample_pages`` pages of up to ``MAX_EXAMPLE_BYTES`` are sampled by a hash of their HTML.
    Those whose markup identifies the article unambiguously are pseudo-labelled from that markup.
    """
    ship_package(pages.sparkSession)
    sampled = pages.select(valid_utf8_text("html").alias("html")).filter(
        octet_length("html") <= MAX_EXAMPLE_BYTES
    )
    hash_bucket = pmod(xxhash64("html"), max(pages.count(), 1))
    sampled = (
        sampled.filter(hash_bucket < sample_pages)
        .distinct()
        .orderBy(hash_bucket, "html")
        .limit(sample_pages)
    )
    seeds = pages.sparkSession.range(
        composed_pages, numPartitions=composed_pages // EXAMPLES_PER_TASK + 1
    )
    schema = "html string, main_text string"
    return sampled.mapInArrow(_pseudo_label_pages, schema).union(
        seeds.mapInArrow(_generate_synthetic_pages, schema)
    )


def _generate_synthetic_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, texts = zip(*map(compose_page, batch["id"].to_pylist()))
        yield pa.record_batch({"html": sources, "main_text": texts})


def _pseudo_label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label and keep pages with a single article element whose non-boilerplate blocks are all direct prose children."""
    for batch in split_batches_by_bytes(batches, "html", PARSE_BATCH_BYTES):
        forest = DomForest(as_list(batch["html"]))
        is_article = forest.tag_marks == NodeHint.ARTICLE.value
        is_main = (
            (forest.above(is_article) > 0)
            & (forest.above(forest.marked(BOILERPLATE_HINTS)) == 0)
            & (forest.chars > 0)
        )
        is_prose = (
            forest.marked(NodeHint.TITLE | NodeHint.HEADING | NodeHint.PARAGRAPH)
            & is_article[forest.parent]
        )
        is_ambiguous = is_main & ~(
            is_prose[forest.parent] & (forest.link_chars * 2 < forest.chars)
        )
        n_articles, n_blocks, n_ambiguous = (
            forest.below(mask)[forest.roots]
            for mask in (is_article, is_main, is_ambiguous)
        )
        labelled = batch.append_column("main_text", pa.array(forest.joined(is_main)))
        yield labelled.filter((n_articles == 1) & (n_blocks > 0) & (n_ambiguous == 0))


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html", PARSE_BATCH_BYTES):
        forest = DomForest(as_list(batch["html"]))
        main_blocks = [
            set(filter(None, text.split("\n"))) for text in as_list(batch["main_text"])
        ]
        is_main = np.array(
            [
                text in main_blocks[page]
                for text, page in zip(forest.text, forest.page.tolist())
            ]
        )
        features = compute_node_features(forest)
        feature_rows = pa.ListArray.from_arrays(
            np.arange(len(forest) + 1) * len(features), features.T.ravel()
        )
        yield pa.record_batch(
            {
                "label": (forest.below(is_main) > 0).astype(float),
                "features": feature_rows,
            }
        )
