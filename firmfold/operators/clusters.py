"""Cluster companies that are linked, directly or transitively, by shared contact details."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.functions.text import is_missing
from firmfold.operators.grouping import skew_safe_join
from firmfold.operators.reshape import explode_populated_cells
from firmfold.runtime import checkpoint

CONTACT_COLUMNS = ("website_url", "linkedin_url", "primary_contact_email")

CHUNK_SIZE = 1_000_000


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined = skew_safe_join(
        df, labels.selectExpr(f"node AS {column}", "label AS _label"), [column]
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _to_star_edges(edges: DataFrame, iteration: int, chunk_size: int) -> DataFrame:
    """Rewrite each partition's edges as stars that link every ``node`` to a ``hub``, preserving connectivity.

    The hub is the node with the lowest hash priority (``lot``) in its local connected component.
    Each task processes about ``chunk_size`` edges at a time.
    """

    def build_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        (priorities, nodes), endpoints = np.unique(
            [np.r_[priority_a, priority_b], np.r_[a, b]], axis=1, return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pa.record_batch(
            {"node": nodes, "hub": nodes[parent], "lot": priorities[parent]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                if sum(map(len, chunk)) >= chunk_size:
                    yield build_stars(chunk)
                    chunk = []
        if chunk:
            yield build_stars(chunk)

    hashed_edges = edges.select(
        "a", "b", *(F.xxhash64(endpoint, F.lit(iteration)) for endpoint in "ab")
    )
    return hashed_edges.mapInArrow(
        process_partition, "node bigint, hub bigint, lot bigint"
    )


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Assign a ``label`` to each ``node`` of the edges (``a``, ``b``), unique to its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020), with each task first merging
    its local components. Every node is relabelled to its hub with the lowest hash priority, and the
    resulting self-loops are dropped. Each iteration removes a constant fraction of the nodes in
    expectation, so even a long chain converges in O(log n) iterations.
    """
    label_history = []
    for iteration in count():
        star_edges = checkpoint(
            _to_star_edges(edges.filter("a != b"), iteration, chunk_size)
        )
        if star_edges.isEmpty():
            break
        labels = star_edges.groupBy("node").agg(
            F.min(F.struct("lot", "hub"))["hub"].alias("label")
        )
        label_history.append(labels)
        edges = _relabel_nodes(
            _relabel_nodes(star_edges.selectExpr("node AS a", "hub AS b"), "a", labels),
            "b",
            labels,
        )

    components = (
        label_history.pop()
        if label_history
        else edges.selectExpr("a AS node", "b AS label")
    )
    for labels in reversed(label_history):
        components = checkpoint(_relabel_nodes(labels, "label", components))
    return components


def cluster_companies(
    sheet: DataFrame, columns: Sequence[str] = CONTACT_COLUMNS
) -> DataFrame:
    """Return each company's ``cluster_id`` (the lowest company_id in its cluster) and ``cluster_size``.

    Companies that share a contact are linked to the lowest company_id among them rather than pairwise,
    so the edge count stays linear even if millions of companies share a placeholder value.
    """
    is_valid_contact = ~is_missing("text") & (
        ~F.col("column_name").contains("email") | F.col("text").contains("@")
    )
    contact_keys = ["position", "contact"]
    contacts = (
        explode_populated_cells(sheet, columns, "company_id")
        .filter(is_valid_contact)
        .selectExpr("position", "lower(text) AS contact", "company_id AS a")
    )
    edges = skew_safe_join(
        contacts,
        contacts.groupBy(*contact_keys).agg(F.min("a").alias("b")),
        contact_keys,
        "inner",
    )
    companies = (
        sheet.select("company_id").distinct().withColumn("label", F.col("company_id"))
    )
    labelled = checkpoint(
        _relabel_nodes(companies, "label", connected_components(edges))
    )
    clusters = labelled.groupBy("label").agg(
        F.min("company_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return skew_safe_join(labelled, clusters, ["label"], "inner").drop("label")
