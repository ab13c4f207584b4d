"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def join_expressions(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({join_expressions(map(literal, values))})"


def any_of(conditions: Iterable[str]) -> str:
    """Build a predicate that is true if any condition is true and false otherwise, never null."""
    return f"(({' OR '.join(f'({condition})' for condition in conditions) or 'false'}) IS TRUE)"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if all of `columns` are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def any_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if at least one of `columns` is non-null."""
    return "(" + " OR ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names of the conditions that evaluate to true, in input order."""
    name_exprs = join_expressions(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(CAST(array({name_exprs}) AS array<string>))"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build `selectExpr` arguments from a mapping of column names to expressions."""
    return [
        name if expression == name else f"{expression} AS {name}"
        for name, expression in expressions.items()
    ]


def project_with_generator(
    expressions: Mapping[str, str], only_if: str = "true"
) -> str:
    """Build the `to_select_exprs` projection as a single generator that keeps only rows satisfying `only_if`.

    The generator acts as an optimizer barrier. Filters on its output columns don't re-evaluate the
    expressions, and constraint propagation doesn't expand a multi-column predicate for every combination
    of original names and aliases, which takes exponential time.
    """
    return f"inline(if({only_if}, array(struct({join_expressions(to_select_exprs(expressions))})), NULL))"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert keyword arguments to aliased columns for `agg` or `select`."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]
