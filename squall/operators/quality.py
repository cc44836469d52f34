"""Declared data-quality checks: not null, unique, accepted values and relationships.

The checks are declared as rows of a rules table (rule id, model, column,
test, accepted values, referenced model and column). The rules table is
configuration of a few dozen rows; it is read once on the driver and turned
into expressions. In the report, all not-null and accepted-value rules of a
table share one pass, each uniqueness rule is one grouped aggregate (partial
counts before the shuffle) and each relationship rule is one anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TESTS = ("not_null", "unique", "accepted_values", "relationships")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    column_name: str
    test: str
    accepted_values: tuple[str, ...] | None = None
    ref_model: str | None = None
    ref_column: str | None = None


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the declared rules, a small configuration table."""
    out = []
    for r in rules.collect():
        d = r.asDict()
        values = d.get("accepted_values")
        out.append(Rule(int(d["rule_id"]), d["model"], d["column_name"], d["test"],
                        tuple(values) if values is not None else None, d.get("ref_model"), d.get("ref_column")))
    return sorted(out, key=lambda x: x.rule_id)


def check_rules(tables: dict[str, DataFrame], rules: list[Rule]) -> None:
    """Raise an error that names the first rule that can't be evaluated on ``tables``."""
    for r in rules:
        if r.test not in TESTS:
            raise ValueError(f"quality rule {r.rule_id}: unknown test {r.test!r}")
        needed = [(r.model, r.column_name)]
        if r.test == "relationships":
            needed.append((r.ref_model, r.ref_column or r.column_name))
        for model, column in needed:
            if model not in tables:
                raise ValueError(f"quality rule {r.rule_id}: unknown model {model!r}")
            if column not in tables[model].columns:
                raise ValueError(f"quality rule {r.rule_id}: {model} has no column {column!r}")


def value_text(c: Column) -> Column:
    """A value as text: numbers in decimal form (month 7 as ``7``), text as is."""
    return c.cast("string")


def _failed(cells: list[Column]) -> Column:
    """The failing cells of a row, so that a row gives output only for its failures."""
    return F.filter(F.array(*cells), lambda cell: cell["_bad"])


def _id_col(df: DataFrame, id_col: str) -> Column:
    return F.col(id_col) if id_col in df.columns else F.lit(None).cast("string")


def check_not_null(tables: dict[str, DataFrame], rules: list[Rule], id_col: str = "event_id") -> DataFrame:
    """One row per rule and offending row: rule_id, model, column_name and the row's id."""
    parts = []
    for model, df in tables.items():
        mine = [r for r in rules if r.test == "not_null" and r.model == model]
        if not mine:
            continue
        items = [F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.lit(r.column_name).alias("column_name"),
                          F.col(r.column_name).isNull().alias("_bad")) for r in mine]
        cells = df.select(_id_col(df, id_col).alias("event_id"), F.inline(_failed(items)))
        parts.append(cells.select("rule_id", F.lit(model).alias("model"), "column_name", "event_id"))
    return _union(parts, "rule_id bigint, model string, column_name string, event_id string", tables)


def check_unique(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Non-null values seen in more than one row, per uniqueness rule, with their row counts."""
    parts = []
    for r in rules:
        if r.test != "unique" or r.model not in tables:
            continue
        df = tables[r.model]
        dup = (
            df.where(F.col(r.column_name).isNotNull())
            .groupBy(r.column_name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
        )
        parts.append(dup.select(F.lit(r.model).alias("model"), value_text(F.col(r.column_name)).alias("event_id"),
                                "row_count", F.lit(r.rule_id).cast("bigint").alias("rule_id")))
    return _union(parts, "model string, event_id string, row_count bigint, rule_id bigint", tables)


def check_accepted_values(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Non-null values outside each declared set, with their row counts."""
    parts = []
    for model, df in tables.items():
        mine = [r for r in rules if r.test == "accepted_values" and r.model == model]
        if not mine:
            continue
        items = []
        for r in mine:
            v = value_text(F.col(r.column_name))
            items.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                  F.lit(r.column_name).alias("column_name"), v.alias("value"),
                                  (v.isNotNull() & ~v.isin(list(r.accepted_values or ()))).alias("_bad")))
        cells = df.select(F.inline(_failed(items)))
        parts.append(cells.groupBy("rule_id", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
                     .select("rule_id", F.lit(model).alias("model"), "column_name", "value", "row_count"))
    return _union(parts, "rule_id bigint, model string, column_name string, value string, row_count bigint",
                  tables)


def check_relationships(child: DataFrame, parent: DataFrame, col: str = "event_id",
                        parent_col: str | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent key.

    Parent keys are made distinct first (repeated keys collapse inside each
    scan task), so no parent key can fill a join partition; the anti join is
    broadcast when the key set is small and otherwise shuffled, with skewed
    child partitions split by adaptive execution.
    """
    parent_col = parent_col or col
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def flag_broken_rules(df: DataFrame, model: str, tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Every row of ``df`` with ``failed_rules``, the ascending ids of the rules of ``model`` it breaks.

    ``tables`` holds the models that the rules name. Row-level rules are plain
    expressions. A uniqueness rule joins the values found more than once and a
    relationship rule the distinct keys of its parent, so no join repeats a row.
    """
    mine = [r for r in rules if r.model == model]
    check_rules({**tables, model: df}, mine)
    marked, broken = df, []
    for r in mine:
        value = F.col(r.column_name)
        if r.test == "not_null":
            fails = value.isNull()
        elif r.test == "accepted_values":
            fails = value.isNotNull() & ~value_text(value).isin(list(r.accepted_values or ()))
        else:
            key, found = f"_key_{r.rule_id}", f"_found_{r.rule_id}"
            source, column = (df, r.column_name) if r.test == "unique" else (
                tables[r.ref_model], r.ref_column or r.column_name)
            keys = source.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key)).agg(
                F.count(F.lit(1)).alias(found))
            if r.test == "unique":
                keys = keys.where(F.col(found) > 1)
            marked = marked.join(keys, value == F.col(key), "left")
            fails = F.col(found).isNotNull() if r.test == "unique" else value.isNotNull() & F.col(found).isNull()
        broken.append(F.when(fails, F.lit(r.rule_id).cast("bigint")))
    failed = F.array_sort(F.array_compact(F.array(*broken))) if broken else F.array().cast("array<bigint>")
    return marked.select(*df.columns, failed.alias("failed_rules"))


def quality_report(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: rule_id, model, column_name, test, failures and passed.

    not_null counts null rows; unique counts values found in more than one
    row; accepted_values counts distinct values outside the set;
    relationships counts rows whose value is absent from the referenced
    column. A failing rule does not stop the report; one that can't be
    evaluated is an error.
    """
    check_rules(tables, rules)
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for model, df in tables.items():
        nulls = [r for r in rules if r.test == "not_null" and r.model == model]
        sets = [r for r in rules if r.test == "accepted_values" and r.model == model]
        if not nulls and not sets:
            continue
        # One pass per table for both row-level kinds: every failing cell
        # becomes (rule, value); not-null rules count rows, accepted-value
        # rules count distinct values.
        items = [F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                          F.lit(None).cast("string").alias("value"),
                          F.col(r.column_name).isNull().alias("_bad")) for r in nulls]
        for r in sets:
            v = value_text(F.col(r.column_name))
            items.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), v.alias("value"),
                                  (v.isNotNull() & ~v.isin(list(r.accepted_values or ()))).alias("_bad")))
        bad = df.select(F.inline(_failed(items)))
        null_ids = [r.rule_id for r in nulls]
        counted = bad.groupBy("rule_id").agg(F.count(F.lit(1)).alias("_rows"),
                                            F.count_distinct("value").alias("_values"))
        parts.append(counted.select(
            "rule_id",
            F.when(F.col("rule_id").isin(null_ids), F.col("_rows")).otherwise(F.col("_values")).alias("failures"),
        ))
    parts.append(check_unique(tables, rules).groupBy("rule_id").agg(F.count(F.lit(1)).alias("failures")))
    for r in rules:
        if r.test == "relationships" and r.model in tables and r.ref_model in tables:
            missing = check_relationships(tables[r.model], tables[r.ref_model], r.column_name, r.ref_column)
            parts.append(missing.agg(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                     F.count(F.lit(1)).alias("failures")))
    failures = _union([p.select(F.col("rule_id").cast("bigint"), F.col("failures").cast("bigint")) for p in parts],
                      "rule_id bigint, failures bigint", tables)
    declared = spark.createDataFrame([(r.rule_id, r.model, r.column_name, r.test) for r in rules],
                                     "rule_id bigint, model string, column_name string, test string")
    out = declared.join(failures.groupBy("rule_id").agg(F.sum("failures").alias("failures")), "rule_id", "left")
    out = out.withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    return out.select("rule_id", "model", "column_name", "test", "failures",
                      (F.col("failures") == 0).alias("passed"))


def _union(parts: list[DataFrame], schema: str, tables: dict[str, DataFrame]) -> DataFrame:
    if not parts:
        spark: SparkSession = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
