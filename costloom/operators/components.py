"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from costloom.functions.sql import to_named_columns
from costloom.operators.joins import lookup_join
from costloom.session import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return each linked `node` and its `component`, identified by a representative node.

    Each iteration merges every node into the neighbour with the smallest hash. This shrinks any graph by
    a constant factor on average, so even a chain takes a logarithmic number of iterations. The edge count
    never grows, and the edges of a high-degree node are combined before each shuffle.
    """
    mappings = []
    edges = _normalise_edges(edges)
    while not edges.isEmpty():
        mapping = checkpoint(_choose_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _normalise_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    components = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return checkpoint(components)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS candidate",
    )
    return candidates.groupBy("node").agg(
        *to_named_columns(component=f"min_by(candidate, xxhash64({seed}, candidate))")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, mapping.selectExpr(f"node AS {column}", "component AS _merged"), [column]
    )
    return joined.selectExpr(
        *(
            f"coalesce(_merged, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
