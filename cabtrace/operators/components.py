"""Connected components by iterative graph contraction.

Each task finds the components of its own edges. Nodes shared between tasks connect those local
components, forming a much smaller graph that is processed recursively. No task ever needs a whole
component or all the edges of one node. Recursion stops when the remaining edges fit in one chunk.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from cabtrace.operators.skew import size_aware_join
from cabtrace.session import get_max_rows_per_key
from cabtrace.sources.scratch import materialize


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`.

    Node ids are integers, and each component is labelled with one of its node ids. The `within`
    columns, such as a day number, partition the edges into independent graphs.
    """
    return _label_components(edges.select(*within, "a", "b"), list(within), depth=0)


def _label_components(edges: DataFrame, within: list[str], depth: int) -> DataFrame:
    schema = edges.selectExpr(*within, "a AS node", "a AS root").schema
    chunk_rows = 5 * get_max_rows_per_key(edges.sparkSession)
    merge = partial(_merge_in_chunks, within=within, chunk_rows=chunk_rows, seed=depth)
    # Sort the edges so that a retried task produces the same chunks.
    local_roots = edges.sortWithinPartitions(edges.columns).mapInPandas(merge, schema)
    # A node has at most one row per chunk here, regardless of its degree.
    node_window = Window.partitionBy(*within, "node").orderBy("root")
    window_cols = {
        "component": F.min("root").over(node_window),
        "place": row_number().over(node_window),
    }
    roots = materialize(local_roots.withColumns(window_cols), "component-roots")
    labels = roots.where("place = 1").select(*within, "node", "component")
    root_edges = roots.where("root != component").selectExpr(
        *within, "root AS a", "component AS b"
    )
    if not (num_root_edges := root_edges.count()):
        return labels
    if num_root_edges <= chunk_rows:
        merged = root_edges.coalesce(1).mapInPandas(merge, schema)
    else:
        merged = _label_components(root_edges.distinct(), within, depth + 1)
    merged = materialize(
        merged.toDF(*within, "component", "merged"), "merged-components"
    )
    return size_aware_join(
        labels, merged, [*within, "component"], "left", ["node"]
    ).selectExpr(*within, "node", "coalesce(merged, component) AS component")


def _merge_in_chunks(
    batches: Iterator[pd.DataFrame], within: list[str], chunk_rows: int, seed: int
) -> Iterator[pd.DataFrame]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += len(batch)
        if num_rows >= chunk_rows:
            yield _merge(pd.concat(chunk), within, seed)
            chunk, num_rows = [], 0
    if num_rows:
        yield _merge(pd.concat(chunk), within, seed)


def _merge(edges: pd.DataFrame, within: list[str], seed: int) -> pd.DataFrame:
    """Run union-find on `edges` and return one row per node, with the root of its component."""
    endpoints = pd.concat(
        [edges[within].assign(node=edges[side]) for side in "ab"], ignore_index=True
    )
    # Roots are picked in a new pseudo-random order at each depth. Picking the lowest id would
    # shorten a chain of consecutive ids by only one node at a time.
    node_hashes = pd.util.hash_array(endpoints["node"].to_numpy())
    endpoints["order"] = pd.util.hash_array(node_hashes ^ np.uint64(seed))
    node_indices = endpoints.groupby(["order", *within, "node"]).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]].drop(
        columns="order"
    )

    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return nodes.assign(root=nodes["node"].to_numpy()[root])
