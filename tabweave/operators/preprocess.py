"""Fitted preprocessing: statistics are aggregated on training rows, then
applied to any table as one projection with the statistics as literals.

Blocks, in output order: ``num`` (median fill, then standardise), ``cat_ohe``
(mode fill, then 0/1 per sorted category), ``cat_ord`` (sentinel fill, then
index among sorted categories), ``dt`` (six calendar parts, 0 when missing)
and ``text`` (TF-IDF over a top-term vocabulary).  The fitted object is a
small document saved with Spark and loaded back unchanged.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabweave.functions import dates
from tabweave.functions.values import as_text, is_boolean, is_numeric, nan_to_null, present
from tabweave.operators import quantiles
from tabweave.operators.stats import top_k_per_group

MISSING = "__MISSING__"
# prefix given to a kept key column whose name is also an output feature
KEY_PREFIX = "__key__"
# prefix of the array column that holds the TF-IDF weights of a text column
TEXT_PREFIX = "__text__"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
ROLE_BLOCK = {"numeric": "num", "categorical_low": "cat_ohe", "bool": "cat_ohe",
              "categorical_high": "cat_ord", "datetime": "dt", "text": "text"}


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list (the default stop list)."""
    return StopWordsRemover.loadDefaultStopWords("english")


# ---------------------------------------------------------------- numeric ----

def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians of present values (NULL and NaN ignored)."""
    return {c: m for c, (m, _) in quantiles.exact_medians(df, cols).items()}


def fill_numeric(c: str, fill: float | None, dt=None) -> Column:
    v = nan_to_null(F.col(c).cast("double"))
    return F.coalesce(v, F.lit(fill)) if fill is not None else v


def fit_moments(df: DataFrame, fills: dict[str, float | None]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column after filling."""
    cols = list(fills)
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = fill_numeric(c, fills[c])
        aggs += [F.avg(v).alias(f"a{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"a{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def scaled(c: str, fill: float | None, mean: float | None, std: float | None) -> Column:
    scale = std if std not in (None, 0.0) and not math.isnan(std) else 1.0
    return (fill_numeric(c, fill) - F.lit(mean if mean is not None else 0.0)) / F.lit(scale)


# ------------------------------------------------------------ categorical ----

def category_text(df: DataFrame, c: str) -> Column:
    """Values compared exactly as text ('false'/'true' for booleans)."""
    return as_text(F.col(c), df.schema[c].dataType)


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent present value of each column; ties to the smallest."""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), category_text(df, c).alias("value"))
        for c in cols])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").count()
    top = top_k_per_group(counts, ["column"], [F.col("count").desc(), F.col("value").asc()], 1)
    found = {r["column"]: r["value"] for r in top.collect()}
    return {c: found.get(c) for c in cols}


def fit_categories(df: DataFrame, cols: list[str], fills: dict[str, str | None],
                   limit: int | None = None) -> dict[str, list[str]]:
    """Sorted distinct values of each column after filling NULL with its fill."""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.coalesce(category_text(df, c), F.lit(fills.get(c))).alias("value"))
        for c in cols])).alias("s")).select("s.*").where(F.col("value").isNotNull()).distinct()
    grouped = long.groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("v"))
    found = {r["column"]: list(r["v"]) for r in grouped.collect()}
    return {c: found.get(c, []) for c in cols}


def one_hot_kept(categories: list[str]) -> list[str]:
    """Indicator categories: all of them, or only the second when there are two."""
    return categories[1:] if len(categories) == 2 else list(categories)


def ordinal_code(value: Column, categories: list[str]) -> Column:
    if not categories:
        return F.lit(-1)
    lookup = F.create_map(*[x for i, v in enumerate(categories) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(lookup[value], F.lit(-1))


# ------------------------------------------------------------------ text ----

def tokens(c: Column, stop_words: list[str]) -> Column:
    """Lower-cased maximal runs of 2+ letters, digits or underscores, stop words removed."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return F.filter(toks, lambda t: ~t.isin(stop_words))


def fit_tfidf(df: DataFrame, col: str, max_features: int = 100,
              stop_words: list[str] | None = None) -> dict:
    """Vocabulary (top terms by total count, ties by term) and smoothed idf."""
    stop_words = english_stop_words() if stop_words is None else stop_words
    n = df.count()
    said = tokens(F.col(col), stop_words)
    once = lambda total, rows: lambda t: F.struct(t.alias("term"), F.lit(total).alias("total"), F.lit(rows).alias("df"))
    terms = df.select(F.explode(F.concat(F.transform(said, once(1, 0)), F.transform(F.array_distinct(said), once(0, 1))))
                      .alias("t")).select("t.*")
    totals = terms.groupBy("term").agg(F.sum("total").alias("total"), F.sum("df").alias("df"))
    top = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features).collect()
    vocab = sorted(r["term"] for r in top)
    dfs = {r["term"]: r["df"] for r in top}
    idf = {t: math.log((1 + n) / (1 + dfs[t])) + 1.0 for t in vocab}
    return {"vocab": vocab, "idf": idf, "stop_words": stop_words}


def tfidf_long(df: DataFrame, key_cols: list[str], col: str, fitted: dict) -> DataFrame:
    """(key..., feature, weight): L2-normalised TF-IDF weights, non-zero only."""
    spark = df.sparkSession
    vocab = spark.createDataFrame([(t, w) for t, w in fitted["idf"].items()],
                                  "term string, idf double")
    terms = df.select(*key_cols, F.explode(tokens(F.col(col), fitted["stop_words"])).alias("term"))
    tf = terms.groupBy(*key_cols, "term").count()
    # the vocabulary is at most max_features rows, so broadcasting it is bounded
    weighted = tf.join(F.broadcast(vocab), "term").withColumn("w", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*key_cols)))
    return weighted.select(*key_cols, F.concat(F.lit(f"{col}__"), F.col("term")).alias("feature"),
                           (F.col("w") / norm).alias("weight"))


def with_text_weights(df: DataFrame, texts: dict[str, dict]) -> DataFrame:
    """Add for each text column an array of unit-length TF-IDF weights, terms ascending; all 0
    for a text without vocabulary terms.

    The vocabulary terms of a text are first joined to one string, in which each term is
    counted by what its removal shortens."""
    for col, fitted in texts.items():
        name, terms = TEXT_PREFIX + col, sorted(fitted["vocab"])
        if not terms:
            df = df.withColumn(name, F.array().cast("array<double>"))
            continue
        kept = F.filter(tokens(F.col(col), []), lambda t: t.isin(terms))
        df = df.withColumn(name, F.concat(F.lit(" "), F.array_join(kept, "  "), F.lit(" ")))
        counts = [(F.length(name) - F.length(F.replace(F.col(name), F.lit(f" {t} "), F.lit("")))) / (len(t) + 2) for t in terms]
        df = df.withColumn(name, F.array(*[n * fitted["idf"][t] for n, t in zip(counts, terms)]))
        norm = F.sqrt(F.aggregate(name, F.lit(0.0), lambda total, w: total + w * w))
        # a norm named inside the inner function only would be worked out again for every term
        df = df.withColumn(name, F.transform(F.array(norm), lambda n: F.transform(
            name, lambda w: w / F.when(n > 0, n).otherwise(1.0)))[0])
    return df


# ------------------------------------------------------------ preprocessor ----

@dataclass
class ColumnSpec:
    column: str
    role: str
    block: str | None
    params: dict = field(default_factory=dict)

    def n_outputs(self) -> int:
        if self.block == "num":
            return 1
        if self.block == "cat_ohe":
            return len(one_hot_kept(self.params.get("categories", [])))
        if self.block == "cat_ord":
            return 1
        if self.block == "dt":
            return len(dates.EXTRACT_PARTS)
        if self.block == "text":
            return len(self.params.get("vocab", []))
        return 0


@dataclass
class FittedPreprocessor:
    """Fitted statistics per input column; ``transform`` is one projection."""
    specs: list[ColumnSpec]
    target: str | None = None

    def outputs(self, df: DataFrame, include_text: bool = True) -> dict[str, Column]:
        out: dict[str, Column] = {}
        for s in self.specs:
            p = s.params
            if s.block == "num":
                out[s.column] = scaled(s.column, p["median"], p["mean"], p["std"])
            elif s.block == "cat_ohe":
                v = F.coalesce(category_text(df, s.column), F.lit(p.get("mode")))
                for cat in one_hot_kept(p["categories"]):
                    out[f"{s.column}_{cat}"] = F.when(v == F.lit(cat), 1.0).otherwise(0.0)
            elif s.block == "cat_ord":
                v = F.coalesce(category_text(df, s.column), F.lit(MISSING))
                out[s.column] = ordinal_code(v, p["categories"]).cast("double")
            elif s.block == "dt":
                ts = dates.as_timestamp(F.col(s.column), df.schema[s.column].dataType)
                for part in dates.EXTRACT_PARTS:
                    out[f"{s.column}__{part}"] = F.coalesce(
                        dates.date_part(ts, part).cast("double"), F.lit(0.0))
            elif s.block == "text" and include_text:
                for i, term in enumerate(sorted(p["vocab"])):
                    out[f"{s.column}__{term}"] = F.element_at(F.col(TEXT_PREFIX + s.column), i + 1)
        return out

    def with_texts(self, df: DataFrame) -> DataFrame:
        """``df`` with the weight arrays that the text features are taken from."""
        return with_text_weights(df, {s.column: s.params for s in self.specs if s.block == "text"})

    def transform(self, df: DataFrame, keep: list[str] | None = None,
                  blocks: set[str] | None = None) -> DataFrame:
        """Wide output: ``keep`` columns followed by the feature columns."""
        specs = self.specs if blocks is None else [s for s in self.specs if s.block in blocks]
        chosen = FittedPreprocessor(specs, self.target)
        df = chosen.with_texts(df)
        feats = chosen.outputs(df)
        keep = [F.col(k).alias(KEY_PREFIX + k if k in feats else k) for k in (keep or [])]
        return df.select(*keep, *[c.alias(n) for n, c in feats.items()])

    def kept_key(self, df: DataFrame, key: str) -> Column:
        """The column under which ``transform`` keeps key ``key``."""
        return F.col(KEY_PREFIX + key if key in self.outputs(df) else key)

    def transform_long(self, df: DataFrame, key_cols: list[str],
                       blocks: set[str] | None = None) -> DataFrame:
        """Long output: (key..., feature, value)."""
        wide = self.transform(df, key_cols, blocks)
        keys = wide.columns[:len(key_cols)]
        long = wide.unpivot(keys, wide.columns[len(key_cols):], "feature", "value")
        return long.select(*[F.col(k).alias(o) for k, o in zip(keys, key_cols)],
                           "feature", "value")

    def feature_names(self, df: DataFrame) -> list[str]:
        return list(self.outputs(df).keys())

    # persistence: one small JSON document written and read with Spark
    def save(self, spark: SparkSession, path: str) -> None:
        doc = json.dumps({"target": self.target, "specs": [asdict(s) for s in self.specs]})
        spark.createDataFrame([(doc,)], "doc string").coalesce(1).write.mode(
            "overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedPreprocessor":
        rows = spark.read.text(path).collect()
        if not rows:
            raise FileNotFoundError(f"no saved preprocessor at {path}")
        doc = json.loads(rows[0]["value"])
        return FittedPreprocessor([ColumnSpec(**s) for s in doc["specs"]], doc["target"])


def missing_column(df: DataFrame, c: str, block: str) -> Column:
    """Whether a value counts as missing for its block: null, NaN, or text that is no date."""
    if block == "dt":
        return dates.as_timestamp(F.col(c), df.schema[c].dataType).isNull()
    return ~present(F.col(c), df.schema[c].dataType)


def compare_rows(fitted: FittedPreprocessor, rows: DataFrame) -> list[tuple]:
    """(column, block, missing share when fitted, missing share of ``rows``, share of values that
    are new, mean of the scaled values) for each column with a block, in one aggregate."""
    specs = [s for s in fitted.specs if s.block]
    share = lambda flag: F.avg(flag.cast("double"))
    aggs = []
    for s in specs:
        absent, nothing = missing_column(rows, s.column, s.block), F.lit(None).cast("double")
        unseen = shift = nothing
        if s.block in ("cat_ohe", "cat_ord"):
            unseen = share(F.when(~absent, ordinal_code(category_text(rows, s.column), s.params["categories"]) < 0))
        if s.block == "num":
            shift = F.avg(scaled(s.column, s.params["median"], s.params["mean"], s.params["std"]))
        aggs += [share(absent), unseen, shift]
    found = rows.agg(*[a.alias(f"a{i}") for i, a in enumerate(aggs)]).collect()[0]
    return [(s.column, s.block, s.params["missing_frac"], *found[3 * i:3 * i + 3]) for i, s in enumerate(specs)]


def fit_preprocessor(train: DataFrame, roles: dict[str, str], target: str | None = None,
                     include_datetime: bool = True, include_text: bool = False,
                     text_max_features: int = 100) -> FittedPreprocessor:
    """Fit every block on ``train`` given each column's role."""
    cols = [c for c in train.columns if c != target and c in roles]
    block_of = {}
    for c in cols:
        b = ROLE_BLOCK.get(roles[c])
        if b == "dt" and not include_datetime or b == "text" and not include_text:
            b = None
        block_of[c] = b
    num = [c for c in cols if block_of[c] == "num"]
    ohe = [c for c in cols if block_of[c] == "cat_ohe"]
    ordc = [c for c in cols if block_of[c] == "cat_ord"]
    medians = fit_medians(train, num)
    moments = fit_moments(train, {c: m for c, m in medians.items() if m is not None})
    modes = fit_modes(train, ohe)
    ohe_cats = fit_categories(train, ohe, modes)
    ord_cats = fit_categories(train, ordc, {c: MISSING for c in ordc})
    specs = []
    for c in cols:
        b = block_of[c]
        if b == "num":
            if medians[c] is None:
                specs.append(ColumnSpec(c, roles[c], None, {"dropped": "all missing"}))
                continue
            mean, std = moments[c]
            specs.append(ColumnSpec(c, roles[c], b, {"median": medians[c], "mean": mean,
                                                     "std": std}))
        elif b == "cat_ohe":
            specs.append(ColumnSpec(c, roles[c], b, {"mode": modes[c],
                                                     "categories": ohe_cats[c]}))
        elif b == "cat_ord":
            specs.append(ColumnSpec(c, roles[c], b, {"categories": ord_cats[c]}))
        elif b == "text":
            fitted = fit_tfidf(train, c, text_max_features)
            specs.append(ColumnSpec(c, roles[c], b, {"vocab": fitted["vocab"],
                                                     "idf": fitted["idf"]}))
        else:
            specs.append(ColumnSpec(c, roles[c], b))
    fitted = [s for s in specs if s.block]
    if fitted:
        shares = train.agg(*[F.avg(missing_column(train, s.column, s.block).cast("double")) for s in fitted]).collect()[0]
        for s, share in zip(fitted, shares):
            s.params["missing_frac"] = share
    return FittedPreprocessor(specs, target)


def encode_labels(df: DataFrame, label: str) -> tuple[DataFrame, list]:
    """Text labels to 0-based indices among sorted classes (NULL as its own
    '__MISSING__' class), returned as ``label_index`` double; numeric labels pass."""
    dt = df.schema[label].dataType
    if is_numeric(dt) and not is_boolean(dt):
        return df.withColumn("label_index", F.col(label).cast("double")), []
    text = F.coalesce(as_text(F.col(label), dt), F.lit(MISSING))
    classes = [r[0] for r in df.select(text.alias("v")).distinct().orderBy("v").collect()]
    lookup = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    return df.withColumn("label_index", lookup[text]), classes


def decode_labels(index: Column, classes: list[str]) -> Column:
    arr = F.array(*[F.lit(c) for c in classes])
    return F.element_at(arr, index.cast("int") + 1)


def present_flag(df: DataFrame, c: str) -> Column:
    return present(F.col(c), df.schema[c].dataType)
