"""Cut a corpus into shards of near-equal bytes by sampled splitters.

Records are ordered by a checksum of their text.  Keys drawn with a chance in
proportion to record size give the boundaries of many small ranges; a range that
turns out overfull (copies of one text may hold a third of all bytes) is divided
further by document id.  Consecutive ranges then fill the shards in order, so a
shard differs from the mean by about the size of one small range or one record,
and equal texts stay together unless they are too many for one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.session import table

SHARDS = 40
RANGES_PER_SHARD = 64
_BUCKETS = 4096


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus 16 for the record's head."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def _key(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def _bucket(key: Column) -> Column:
    return F.floor(key / ((1 << 32) // _BUCKETS)).cast("int")


def _splitters(records: DataFrame, total: int, ranges: int) -> DataFrame:
    """Size-weighted sample of keys, as one row per key bucket: bucket, base, keys.

    At most about ``ranges`` keys are drawn; ``base`` counts those of earlier buckets.
    """
    unit = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(17)), 11) / float(1 << 53)
    keys = records.where(unit < F.col("size") * (ranges / max(total, 1))).select("key").distinct()
    inside = keys.groupBy(_bucket(F.col("key")).alias("bucket")).agg(F.sort_array(F.collect_list("key")).alias("keys"))
    spine = records.sparkSession.range(_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = spine.join(inside, "bucket", "left").withColumn("keys", F.coalesce("keys", F.array().cast("array<bigint>")))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return filled.withColumn("base", F.coalesce(F.sum(F.size("keys")).over(earlier), F.lit(0)))


def _with_range(records: DataFrame, splitters: DataFrame) -> DataFrame:
    """Number of the range of every record, found among the few splitters of its bucket."""
    found = records.withColumn("bucket", _bucket(F.col("key"))).join(F.broadcast(splitters), "bucket")
    below = F.size(F.filter("keys", lambda k: k <= F.col("key")))
    return found.withColumn("range", F.col("base") + below).drop("bucket", "base", "keys")


def _with_part(records: DataFrame, parts: DataFrame) -> DataFrame:
    part = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.col("parts")).cast("int")
    return records.join(F.broadcast(parts), "range").withColumn("part", part).drop("parts")


class ShardPlan:
    """Boundaries fitted to one corpus: splitters, parts of overfull ranges, and their shards.

    Each table has a bounded number of rows (key buckets, and ranges in proportion to
    ``shards``), whatever the size of the corpus.
    """

    def __init__(self, documents: DataFrame, shards: int = SHARDS):
        ranges = shards * RANGES_PER_SHARD
        self.records = stored(documents.select(
            "doc_id", record_size(F.col("text")).alias("size"), _key(F.col("text")).alias("key")), "shard-records")
        total = self.records.agg(F.sum("size")).first()[0] or 0
        limit = max(total // ranges, 1)
        self.splitters = stored(_splitters(self.records, total, ranges), "shard-splitters")
        ranged = _with_range(self.records, self.splitters)
        self.parts = stored(ranged.groupBy("range").agg(
            F.ceil(F.sum("size") / (2 * limit)).cast("long").alias("parts")), "shard-parts")
        units = _with_part(ranged, self.parts).groupBy("range", "part").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
        middle = F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) + F.col("bytes") / 2
        units = units.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        inside = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
        self.units = stored(units.select("range", "part", "shard", F.coalesce(
            F.sum("rows").over(inside), F.lit(0)).alias("first_slot")), "shard-units")

    def place(self, keyed: DataFrame) -> DataFrame:
        """Add range, part, shard and first_slot to rows with doc_id and key."""
        placed = _with_part(_with_range(keyed, self.splitters), self.parts)
        return placed.join(F.broadcast(self.units), ["range", "part"])


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with one more column, ``shard``, from 0 to ``shards`` - 1.

    Null texts count as empty ones; repeated rows are kept; an existing column named
    ``shard`` is replaced; an empty table gives an empty one.
    """
    columns = [c for c in documents.columns if c != "shard"]
    keyed = documents.select("doc_id", _key(F.col("text")).alias("key"), F.struct(*columns).alias("_row"))
    return ShardPlan(documents, shards).place(keyed).select("_row.*", "shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place within the shard of every document of ``documents``."""
    plan = ShardPlan(table(spark, data_dir, "documents"))
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    return plan.place(plan.records).select(
        "doc_id", "size", F.col("key").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        (F.col("first_slot") + F.row_number().over(order) - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
