"""Mergeable, bounded-size sketches for distributed approximate aggregation."""

# 2**14 registers use 8 KiB and give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A KLL sketch of this size has a normalised rank error below 0.001 with 99% confidence.
QUANTILE_SKETCH_SIZE = 3000


def distinct_sketch(value: str) -> str:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so empty strings are counted."""
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {DISTINCT_PRECISION})"
