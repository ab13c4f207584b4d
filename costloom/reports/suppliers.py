"""Supplier entity resolution and spend distribution reports."""

from pyspark.sql import DataFrame

from costloom.functions.money import NET, ratio, total
from costloom.functions.sketches import distinct_sketch
from costloom.functions.sql import project_with_generator, to_named_columns
from costloom.functions.text import is_blank, normalize_name, strip
from costloom.operators.components import connected_components
from costloom.operators.joins import lookup_join
from costloom.operators.ordered import group_sum, running_sum, split_window
from costloom.operators.similarity import find_near_matches
from costloom.reports.spending import aggregate_by_booked_month
from costloom.session import checkpoint


def _supplier_lines(ledger: DataFrame, *columns: str) -> DataFrame:
    lines = ledger.filter(f"NOT {is_blank('supplier_code')}")
    return lines.selectExpr(
        f"{strip('supplier_code')} AS supplier_code", f"{NET} AS net", *columns
    )


def rank_suppliers_by_spend(ledger: DataFrame) -> DataFrame:
    """Rank all suppliers with positive net spend and compute their cumulative share of the total."""
    suppliers = (
        _supplier_lines(ledger, "invoice_no", "cost_center_code")
        .groupBy("supplier_code")
        .agg(
            *to_named_columns(
                net_amount=total("net"),
                invoice_count="count(DISTINCT invoice_no)",
                cost_center_count="count(DISTINCT cost_center_code)",
            )
        )
        .filter("net_amount > 0")
    )
    ranked = split_window(
        suppliers.selectExpr("*", "-net_amount AS largest_first"),
        group=[],
        order=["largest_first", "supplier_code"],
        rank_no=running_sum("1"),
        net_so_far=running_sum("net_amount"),
        net_of_all=group_sum("net_amount"),
    )
    return ranked.selectExpr(
        *suppliers.columns,
        "rank_no",
        f"{ratio('net_so_far', 'net_of_all')} AS cumulative_share",
    )


def resolve_supplier_identities(ledger: DataFrame) -> DataFrame:
    """Group supplier codes linked by shared names, and return each with its group's code, size and net spend."""
    name_variants = checkpoint(
        _supplier_lines(ledger, "supplier_name")
        .groupBy("supplier_code", "supplier_name")
        .agg(*to_named_columns(name=normalize_name("supplier_name"), net="sum(net)"))
        .drop("supplier_name")
    )
    # Linking each code to the minimum code per name gives the same connected components as linking all pairs.
    min_codes = (
        name_variants.filter("name <> ''")
        .groupBy("name")
        .agg(*to_named_columns(first_code="min(supplier_code)"))
    )
    edges = lookup_join(name_variants, min_codes, ["name"], "inner").selectExpr(
        "first_code AS a", "supplier_code AS b"
    )
    members = checkpoint(
        name_variants.groupBy("supplier_code")
        .agg(*to_named_columns(net="sum(net)"))
        .join(
            connected_components(edges).withColumnRenamed("node", "supplier_code"),
            "supplier_code",
            "left",
        )
        .selectExpr(
            "supplier_code", "net", "coalesce(component, supplier_code) AS component"
        )
    )
    groups = members.groupBy("component").agg(
        *to_named_columns(
            group_code="min(supplier_code)",
            group_size="count(*)",
            group_net=total("net"),
        )
    )
    return lookup_join(members, groups, ["component"], "inner").drop("net", "component")


def find_similar_names(ledger: DataFrame, min_length: int = 8) -> DataFrame:
    """Find all pairs of normalised supplier names of at least `min_length` code points within edit distance 2."""
    names = (
        ledger.select("supplier_name")
        .distinct()
        .selectExpr(project_with_generator({"name": normalize_name("supplier_name")}))
        .filter(f"length(name) >= {min_length:d}")
        .distinct()
    )
    return find_near_matches(checkpoint(names), "name").toDF(
        "name_a", "name_b", "edit_distance"
    )


def build_supplier_sketches(ledger: DataFrame) -> DataFrame:
    """Return the line count and a mergeable `sketch` of distinct suppliers per account and booked month."""
    lines = ledger.filter("account_code IS NOT NULL AND supplier_code IS NOT NULL")
    return aggregate_by_booked_month(
        lines,
        ["account_code"],
        line_count="count(*)",
        sketch=distinct_sketch("supplier_code"),
    )


def estimate_suppliers_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct supplier counts from the output of `build_supplier_sketches`."""
    ytd_window = "PARTITION BY account_code, year(booked_month) ORDER BY booked_month"
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(sketch) AS month_estimate",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({ytd_window})) AS to_date_estimate",
    )
