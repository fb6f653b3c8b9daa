"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
digest. New documents are reduced to their distinct digests, which a sort-merge
anti-join compares with the index without shuffling it; digests not found are
appended together with the document that stays. A batch that runs again, say
after a failure, finds its own documents and gives the same result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.session import Scratch


def text_digest(text: str | Column) -> Column:
    """SHA-256, as hexadecimal text, of the text with A-Z lower-cased; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered.cast("binary"), 256)


class DigestIndex:
    """The index table `name`, whose files lie in `folder`; both are made on first use."""

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int = 64, key_type: str = "bigint"):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id {key_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add_missing(self, keepers: DataFrame) -> None:
        """Append the rows of `keepers` (digest, keep_id; digests are distinct) whose digest the index lacks."""
        missing = keepers.join(self.table().hint("merge"), "digest", "left_anti")
        missing.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)

    def forget(self) -> None:
        """Drop the table's name; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def find_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: `key`, `keep_id`, `group_size`, `kept`, `text_sha256`, after adding new texts to the index.

    Of equal texts in a batch the largest key stays, unless an earlier batch
    already holds the text; then that document does. `group_size` counts the
    rows of this batch. A row that repeats key and text shares the decision.
    Rows without a key stay only where no other row has their text.
    """
    scratch = Scratch(docs.sparkSession, "copies")
    digests = scratch.keep(docs.select(F.col(key), text_digest(text).alias("digest")), "digests")
    groups = scratch.keep(digests.groupBy("digest").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size")), "groups")
    index.add_missing(groups)
    keepers = scratch.keep(index.table().join(groups.select("digest", "group_size").hint("merge"), "digest"), "keepers")
    return digests.join(keepers, "digest").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each text that the index did not hold for another document."""
    row_key = F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_key")
    kept = find_copies(docs, index, key, text).where("kept").select(row_key, F.col("text_sha256").alias("_digest")).distinct()
    one_each = docs.select("*", row_key, text_digest(text).alias("_digest")).join(kept, ["_key", "_digest"]).dropDuplicates(["_key", "_digest"])
    return one_each.select(*(F.col(f"`{c}`") for c in docs.columns))
