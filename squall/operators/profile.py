"""Profiling operators for any table of text columns.

Statistics that cover many columns are computed in one aggregate over the
table and then turned into one row per column, so a profile reads the table
once per operator. Distinct counts unpivot the table into (column, value)
pairs and aggregate them: each scan task first removes its own repeated
pairs, so a value that fills a third of the table still reaches the shuffle
as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall import schemas
from squall.functions import damage_status, damage_token_class, month_name, parse_storm_timestamp, parse_whole_number
from squall.functions.numbers import is_float_text, is_integer_text
from squall.operators.clean import cast_coordinate


def _per_column(agg_row: DataFrame, columns: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``{field}_{i}`` into one row per column."""
    items = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    out = agg_row.select(F.inline(F.array(*items)))
    return out.select("column_name", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def _pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """One (column_name, value) row per cell of ``columns``, values as text."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*items)))


def preview_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order, unchanged, with ``rank`` 1 to n."""
    order = [F.col(c).asc() for c in order_by]
    top = df.orderBy(*order).limit(int(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count"))


def infer_column_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The narrowest of integer, float or string that fits every non-null value of each column."""
    columns = columns or df.columns
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c).cast("string")
        aggs += [
            F.count(col).alias(f"n_{i}"),
            F.bool_and(is_integer_text(col)).alias(f"int_{i}"),
            F.bool_and(is_float_text(col)).alias(f"float_{i}"),
        ]
    stats = _per_column(df.agg(*aggs), columns, {"n": "bigint", "int": "boolean", "float": "boolean"})
    inferred = (
        F.when(F.col("n") == 0, "string")
        .when(F.col("int"), "integer")
        .when(F.col("float"), "float")
        .otherwise("string")
    )
    return stats.select("column_name", inferred.alias("inferred_type"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null values per column; empty text is a value."""
    columns = columns or df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_count_{i}") for i, c in enumerate(columns)]
    return _per_column(df.agg(*aggs), columns, {"null_count": "bigint"})


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Surplus rows per key: rows minus distinct non-null keys, and keys seen more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        (F.sum("n") - F.count(key)).cast("bigint").alias("duplicate_rows"),
        F.count(key).cast("bigint").alias("distinct_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("ids_repeated"),
    )


# Values longer than this are compared by their SHA-256 digest when counting
# distinct values, so long texts do not travel through the shuffle.
DIGEST_ABOVE_CHARS = 64


def _compact_key(value: Column) -> Column:
    """The value itself when short, else a marked SHA-256 digest of it.

    Short values and digests cannot meet: a digest key is 65 characters
    (a marker and 64 hex digits) and only replaces values longer than 64.
    """
    digest = F.concat(F.lit("#"), F.sha2(value, 256))
    return F.when(F.length(value) > DIGEST_ABOVE_CHARS, digest).otherwise(value)


def distinct_counts(df: DataFrame, columns: list[str] | None = None, skip_empty: bool = False) -> DataFrame:
    """Exact distinct non-null values per column (empty text too unless ``skip_empty``).

    Long values are deduplicated by their SHA-256 digest, which changes the
    count only on a digest collision.
    """
    columns = columns or df.columns
    pairs = _pairs(df, columns).where(F.col("value").isNotNull())
    if skip_empty:
        pairs = pairs.where(F.col("value") != "")
    found = (
        pairs.select("column_name", _compact_key(F.col("value")).alias("value"))
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")
    )


def approx_distinct_counts(
    df: DataFrame, columns: list[str] | None = None, lg_entries: int = 14
) -> DataFrame:
    """Estimated distinct non-null values per column from theta sketches, in one pass.

    A sketch keeps the smallest ``2 ** lg_entries`` hashes of a column's values. While
    all of them fit, the count is exact; beyond that the relative standard error is
    about 0.8% with 14. Tasks send only their sketches, which have a fixed size.
    """
    columns = columns or df.columns

    def estimate(c: str) -> Column:
        # Sketches skip empty text, which is a value here, so they are given hashes.
        value = F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c).cast("string")))
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries))

    aggs = [estimate(c).alias(f"approx_distinct_{i}") for i, c in enumerate(columns)]
    return _per_column(df.agg(*aggs), columns, {"approx_distinct": "double"})


def value_counts(df: DataFrame, col: str, out: str = "row_count") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def ranked_counts(df: DataFrame, col: str, name: str) -> DataFrame:
    """Value frequencies of ``col`` with ``rank`` by count, ties by value."""
    counts = value_counts(df, col).withColumnRenamed(col, name)
    w = Window.orderBy(F.col("row_count").desc(), F.col(name).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_values(df: DataFrame, columns: list[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value."""
    counts = (
        _pairs(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("token_count"))
    )
    order = [F.col("token_count").desc(), F.col("value").asc()]
    parts = []
    for c in columns:
        top = counts.where(F.col("column_name") == c).orderBy(*order).limit(int(k))
        parts.append(top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "rank", F.col("value").alias("token"), "token_count")


def date_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Earliest and latest parsed time per column, and values missing or not parsing."""
    aggs = []
    for i, c in enumerate(columns):
        ts = parse_storm_timestamp(c)
        aggs += [F.min(ts).alias(f"earliest_{i}"), F.max(ts).alias(f"latest_{i}"),
                 F.count_if(ts.isNull()).alias(f"invalid_count_{i}")]
    return _per_column(df.agg(*aggs), columns,
                       {"earliest": "timestamp_ntz", "latest": "timestamp_ntz", "invalid_count": "bigint"})


def junk_column_report(df: DataFrame, sparse_at: float = 0.4, columns: list[str] | None = None) -> DataFrame:
    """Per column: the share of null or empty values, distinct other values and a verdict
    (constant, sparse or keep)."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull() | (F.col(c).cast("string") == "")).alias(f"empty_{i}")
        for i, c in enumerate(columns)
    ]
    empties = _per_column(df.agg(*aggs).select(*[F.try_divide(f"empty_{i}", "_rows")
                                                 for i in range(len(columns))]).toDF(
        *[f"empty_share_{i}" for i in range(len(columns))]), columns, {"empty_share": "double"})
    distinct = distinct_counts(df, columns, skip_empty=True)
    verdict = (
        F.when(F.col("distinct_count") <= 1, "constant")
        .when(F.col("empty_share") >= sparse_at, "sparse")
        .otherwise("keep")
    )
    return empties.join(distinct, "column_name").select("column_name", "empty_share", "distinct_count",
                                                         verdict.alias("verdict"))


def redundant_column_check(df: DataFrame, a: str, b: str) -> DataFrame:
    """Whether two columns map one to one, over rows where both are set."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b).distinct()
    out = pairs.agg(
        F.count_distinct(a).alias("distinct_a"),
        F.count_distinct(b).alias("distinct_b"),
        F.count(F.lit(1)).alias("distinct_pairs"),
    )
    return out.withColumn(
        "one_to_one",
        (F.col("distinct_a") == F.col("distinct_b")) & (F.col("distinct_b") == F.col("distinct_pairs")),
    )


def token_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and share of each damage-token class per column."""
    pairs = _pairs(df, columns).select("column_name", damage_token_class(F.col("value")).alias("token_class"))
    counts = pairs.groupBy("column_name", "token_class").agg(F.count(F.lit(1)).alias("token_count"))
    rows = F.sum("token_count").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("token_count").cast("double") / rows.cast("double"))


def _repeated_digests(df: DataFrame, col: str, min_repeats: int) -> DataFrame:
    """SHA-256 digests of the texts found in at least ``min_repeats`` rows, with their counts.

    The shuffle carries 32-byte keys instead of whole narratives.
    """
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.sha2(F.col(col), 256).alias("_digest"))
        .agg(F.count(F.lit(1)).alias("repeat_count"))
        .where(F.col("repeat_count") >= min_repeats)
    )


def flag_template_texts(df: DataFrame, col: str, flag: str, min_repeats: int = 10) -> DataFrame:
    """Every row with ``flag``: whether at least ``min_repeats`` rows carry its text. Null gives false."""
    repeated = _repeated_digests(df, col, min_repeats).select("_digest", F.lit(True).alias("_repeated"))
    marked = df.withColumn("_digest", F.sha2(F.col(col), 256)).join(repeated, "_digest", "left")
    return marked.select(*df.columns, F.coalesce("_repeated", F.lit(False)).alias(flag))


def template_texts(df: DataFrame, col: str, min_repeats: int = 10) -> DataFrame:
    """Texts repeated in at least ``min_repeats`` rows, with their counts.

    Only the texts that qualify are fetched back, with a semi join against
    their few digests.
    """
    digest = F.sha2(F.col(col), 256)
    counts = _repeated_digests(df, col, min_repeats)
    texts = (
        df.where(F.col(col).isNotNull())
        .select(F.col(col).alias("narrative"), digest.alias("_digest"))
        .join(counts.select("_digest"), "_digest", "left_semi")
        .dropDuplicates(["_digest"])
    )
    return texts.join(counts, "_digest").select("narrative", "repeat_count")


def cast_checks(df: DataFrame) -> list[tuple[str, Column]]:
    """(raw column, failed-to-parse condition) for every column silver types.

    A value fails when it is set and silver's conversion gives null; a damage
    token also fails when it has no unit and is not a number, which silver
    turns into 0, and when it is too large, which stops the silver build.
    """
    checks = [("YEAR", parse_whole_number("YEAR", "int").isNull())]
    checks += [(c, parse_storm_timestamp(c).isNull()) for c in schemas.DATETIME_COLUMNS]
    checks += [(c, parse_whole_number(c).isNull()) for c in schemas.COUNT_COLUMNS]
    checks += [(c, damage_status(c) != "number") for c in schemas.DAMAGE_COLUMNS]
    checks += [(c, cast_coordinate(c).isNull()) for c in schemas.COORDINATE_COLUMNS]
    return [(c, F.col(c).isNotNull() & cond) for c, cond in checks]


def cast_validity(df: DataFrame) -> DataFrame:
    """Per typed raw column: values that parse, fail to parse or are missing."""
    checks = cast_checks(df)
    aggs = []
    for i, (c, failed) in enumerate(checks):
        aggs += [
            F.count_if(F.col(c).isNotNull() & ~failed).alias(f"parsed_{i}"),
            F.count_if(failed).alias(f"failed_{i}"),
            F.count_if(F.col(c).isNull()).alias(f"missing_{i}"),
        ]
    return _per_column(df.agg(*aggs), [c for c, _ in checks],
                       {"parsed": "bigint", "failed": "bigint", "missing": "bigint"})


def cast_failures(df: DataFrame, id_col: str = "EVENT_ID", file_col: str = "source_file") -> DataFrame:
    """One row per raw row and typed column whose value fails its conversion."""
    checks = cast_checks(df)
    items = [
        F.when(failed, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c, failed in checks
    ]
    return df.select(F.col(id_col).alias("event_id"), F.col(file_col).alias("source_file"),
                     F.inline(F.array_compact(F.array(*items))))


def year_consistency(df: DataFrame) -> DataFrame:
    """Rows whose YEAR differs from the calendar year of their parsed begin time."""
    year = parse_whole_number("YEAR", "int")
    begin_year = F.year(parse_storm_timestamp("BEGIN_DATE_TIME"))
    return df.select(
        F.col("EVENT_ID").alias("event_id"), "source_file", year.alias("year"), begin_year.alias("begin_year")
    ).where(F.col("year") != F.col("begin_year"))


def begin_month_profile(df: DataFrame, col: str = "BEGIN_DATE_TIME") -> DataFrame:
    """Rows per calendar month of the parsed begin time."""
    ts = parse_storm_timestamp(col)
    months = df.select(F.month(ts).alias("month")).where(F.col("month").isNotNull())
    counts = months.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("month", month_name(F.make_timestamp_ntz(F.lit(2000), "month", F.lit(1), F.lit(0), F.lit(0),
                                                                  F.lit(0))).alias("month_name"), "row_count")


def template_narratives(df: DataFrame, col: str = "EVENT_NARRATIVE", min_repeats: int = 10) -> DataFrame:
    """Narratives repeated as boilerplate in at least ``min_repeats`` rows; rows are not removed."""
    return template_texts(df, col, min_repeats)
