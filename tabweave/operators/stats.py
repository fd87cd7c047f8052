"""Column statistics, type inference and profiles.

Everything per column is computed from at most three shared passes over the
table: one global aggregate (row, missing and byte counts), one value-count
table built by unpivoting the columns as text, and one "first values" pass
for key-ordered samples.  Only one row per column ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweave.functions.dates import parse_date_text
from tabweave.functions.values import (as_text, is_boolean, is_float, is_integer,
                                       is_numeric, is_string, is_time, logical_bytes,
                                       missing, present)

TOP_STRUCT = "array<struct<value:string,count:bigint>>"


def _lit_rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "_rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them.

    Spark plans this as a partial per-task limit before the shuffle
    (window group limit), so a huge group only ships ``k`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_counts(df: DataFrame, columns: list[str] | None = None) -> dict:
    """Rows, and per column missing values (NaN counts), present values and bytes."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        dt = df.schema[c].dataType
        aggs.append(F.sum(missing(F.col(c), dt).cast("long")).alias(f"m{i}"))
        aggs.append(F.sum(F.when(present(F.col(c), dt), logical_bytes(F.col(c), dt))
                          .otherwise(0)).alias(f"b{i}"))
        aggs.append(F.sum(F.when(present(F.col(c), dt),
                                 F.coalesce(F.octet_length(as_text(F.col(c), dt)), F.lit(0)))
                          .otherwise(0)).alias(f"t{i}"))
    row = df.agg(*aggs).collect()[0]
    n = row["__rows"]
    return {"n_rows": n,
            "missing": {c: row[f"m{i}"] or 0 for i, c in enumerate(columns)},
            "bytes": {c: row[f"b{i}"] or 0 for i, c in enumerate(columns)},
            "text_bytes": {c: row[f"t{i}"] or 0 for i, c in enumerate(columns)}}


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` to (keep..., column, value, num): present values only,
    ``value`` as text and ``num`` the numeric value (NULL for non-numbers)."""
    keep = keep or []
    structs = []
    for c in columns:
        dt = df.schema[c].dataType
        num = F.col(c).cast("double") if is_numeric(dt) else F.lit(None).cast("double")
        structs.append(F.when(present(F.col(c), dt), F.struct(
            F.lit(c).alias("column"), as_text(F.col(c), dt).alias("value"),
            num.alias("num"))))
    return (df.select(*keep, F.explode(F.array(*structs)).alias("_cv"))
            .where(F.col("_cv").isNotNull())
            .select(*keep, "_cv.column", "_cv.value", "_cv.num"))


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, value, num, count) over present values; partial aggregation
    collapses hot values before the shuffle."""
    columns = columns or df.columns
    return long_values(df, columns).groupBy("column", "value").agg(
        F.first("num").alias("num"), F.count(F.lit(1)).alias("count"))


def distinct_counts(vc: DataFrame) -> DataFrame:
    return vc.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))


def top_values(vc: DataFrame, k: int = 5) -> DataFrame:
    """(column, rank, value, count): most frequent first, ties by value ascending
    (numerically for numbers)."""
    top = top_k_per_group(vc, ["column"], [F.col("count").desc(), F.col("num").asc(),
                                           F.col("value").asc()], k, "rank")
    return top.select("column", F.col("rank").cast("int"), "value", "count")


def top_values_array(vc: DataFrame, k: int = 5) -> DataFrame:
    """(column, top_values) with top_values an ordered array of (value, count)."""
    top = top_values(vc, k)
    return top.groupBy("column").agg(F.sort_array(F.collect_list(
        F.struct("rank", "value", "count"))).alias("_t")).select(
        "column", F.expr("transform(_t, x -> named_struct('value', x.value, 'count', x.count))")
        .cast(TOP_STRUCT).alias("top_values"))


def first_values(df: DataFrame, key_cols: list[str], columns: list[str], k: int) -> DataFrame:
    """(column, position, value): the first ``k`` present values of each column in
    key order, repeats kept, as text."""
    lv = long_values(df, columns, keep=key_cols)
    order = [F.col(c).asc_nulls_last() for c in key_cols]
    top = top_k_per_group(lv, ["column"], order, k, "position")
    return top.select("column", F.col("position").cast("int"), "value")


def date_parse_counts(df: DataFrame, key_cols: list[str], columns: list[str],
                      k: int) -> dict[str, tuple[int, int]]:
    """For string columns: (values sampled, values that parse as dates) among the
    first ``k`` present values in key order."""
    if not columns:
        return {}
    fv = first_values(df, key_cols, columns, k)
    rows = fv.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(parse_date_text(F.col("value")).isNotNull().cast("int")).alias("ok")).collect()
    return {r["column"]: (r["n"], r["ok"] or 0) for r in rows}


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def schema_type(dt: T.DataType, n_distinct: int, sniff: tuple[int, int] | None,
                max_unique: int = 50, ratio: float = 0.35) -> str:
    """Semantic type of the loader's schema report."""
    if is_time(dt):
        return "datetime"
    if is_boolean(dt):
        return "bool"
    if is_integer(dt):
        return "numeric_categorical" if n_distinct <= max_unique else "numeric"
    if is_numeric(dt):
        return "numeric"
    if is_string(dt):
        if sniff and sniff[0] > 0 and sniff[1] / sniff[0] >= ratio:
            return "datetime"
        return "text" if n_distinct > max_unique else "categorical"
    return dt.simpleString()


def profile_type(dt: T.DataType, n_distinct: int, sniff: tuple[int, int] | None,
                 max_unique: int = 50, min_parsed: int = 8) -> str:
    """Semantic type of the profile: a string is a date when enough samples parse."""
    if is_time(dt):
        return "datetime"
    if is_boolean(dt):
        return "bool"
    if is_numeric(dt):
        return "numeric"
    if is_string(dt):
        if sniff and sniff[1] >= min_parsed:
            return "datetime"
        return "text" if n_distinct > max_unique else "categorical"
    return dt.simpleString()


def encoding_role(dt: T.DataType, n_distinct: int, sniff: tuple[int, int] | None,
                  max_ohe: int = 20, ratio: float = 0.4) -> str:
    """Encoding role of preprocessing: the text cut-off is five times the one-hot limit."""
    if is_boolean(dt):
        return "bool"
    if is_numeric(dt):
        return "numeric"
    if is_time(dt):
        return "datetime"
    if is_string(dt):
        if sniff and sniff[0] > 0 and sniff[1] / sniff[0] >= ratio:
            return "datetime"
        if n_distinct > 5 * max_ohe:
            return "text"
        if n_distinct > max_ohe:
            return "categorical_high"
        return "categorical_low"
    return "other"


def column_stats(df: DataFrame, columns: list[str] | None = None,
                 frac_digits: int | None = 4, vc: DataFrame | None = None) -> DataFrame:
    """(column, n_rows, n_missing, missing_frac, n_distinct) for every column."""
    columns = columns or df.columns
    spark = df.sparkSession
    g = global_counts(df, columns)
    vc = vc if vc is not None else value_counts(df, columns)
    nd = {r["column"]: r["n_distinct"] for r in distinct_counts(vc).collect()}
    rows = []
    for c in columns:
        n, m = g["n_rows"], g["missing"][c]
        frac = (m / n) if n else None
        rows.append((c, n, m, frac, nd.get(c, 0)))
    out = _lit_rows(spark, rows, "column string, n_rows bigint, n_missing bigint, "
                                 "missing_frac double, n_distinct bigint")
    if frac_digits is not None:
        out = out.withColumn("missing_frac", F.bround("missing_frac", frac_digits))
    return out


def numeric_columns(df: DataFrame, exclude: list[str] | None = None) -> list[str]:
    exclude = exclude or []
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def variance_ranking(df: DataFrame, columns: list[str], limit: int = 40) -> DataFrame:
    """(column, var, rank): sample variance over present values, largest first,
    ties by column order; columns with NULL variance are left out."""
    aggs = [F.var_samp(F.when(present(F.col(c), df.schema[c].dataType), F.col(c))
                       .cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs).collect()[0]
    ranked = sorted([(c, row[f"v{i}"], i) for i, c in enumerate(columns)
                     if row[f"v{i}"] is not None], key=lambda t: (-t[1], t[2]))[:limit]
    return _lit_rows(df.sparkSession, [(c, v, r + 1) for r, (c, v, _) in enumerate(ranked)],
                     "column string, var double, rank int")


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of each pair (a before b) on rows where both are
    present; NULL with fewer than two rows or a constant side.  One pass."""
    vals = {c: F.when(present(F.col(c), df.schema[c].dataType), F.col(c).cast("double"))
            for c in columns}
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            j = len(pairs)
            pairs.append((a, b))
            aggs += [F.regr_sxy(vals[b], vals[a]).alias(f"xy{j}"),
                     F.regr_sxx(vals[b], vals[a]).alias(f"xx{j}"),
                     F.regr_syy(vals[b], vals[a]).alias(f"yy{j}"),
                     F.regr_count(vals[b], vals[a]).alias(f"n{j}")]
    spark = df.sparkSession
    if not pairs:
        return _lit_rows(spark, [], "col_a string, col_b string, corr double, n_pairs bigint")
    row = df.agg(*aggs).collect()[0]
    out = []
    for j, (a, b) in enumerate(pairs):
        xy, xx, yy, n = row[f"xy{j}"], row[f"xx{j}"], row[f"yy{j}"], row[f"n{j}"]
        corr = None
        if n and n >= 2 and xx and yy and xx > 0 and yy > 0:
            corr = max(-1.0, min(1.0, xy / (xx * yy) ** 0.5))
        out.append((a, b, corr, int(n or 0)))
    return _lit_rows(spark, out, "col_a string, col_b string, corr double, n_pairs bigint")
