"""Exact deduplication using a cuckoo filter index that supports document inserts and deletes.

Texts are duplicates if they have the same *content*: the text with ASCII whitespace removed. The content digest is
hashed to a key, which determines the bucket. Each bucket has a filter of its live keys. A filter miss guarantees that
the key is new, so its text needs no verification. Only the texts of hits are shuffled, for comparison with each other
and with their bucket's stored contents. On overflow, a larger filter is rebuilt from the bucket's stored keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm.cuckoo_filter import (
    CuckooFilter,
    FilterOverflow,
    flag_probable_duplicates,
)
from trailmill.llm.texts import sanitize_text
from trailmill.scaling.joins import (
    broadcast_if_few_rows,
    broadcast_if_small,
    join_salted,
)
from trailmill.scaling.scratch import materialize
from trailmill.schemas import literal_table
from trailmill.session import get_partition_count
from trailmill.sources.folders import join_path, glob_escape

_TABLE_SCHEMAS = {
    "members": "doc_id bigint, n_chars int, digest binary, key bigint",
    "contents": "key bigint, digest binary, content string, bucket bigint",
    "groups": "digest binary, keep_id bigint, group_size bigint",
    "filters": "bucket bigint, slots binary",
}
_SETTINGS_SCHEMA = "buckets int, bucket_rows int, fingerprint_bits int, size bigint"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates within one DataFrame. See ``DedupIndex.duplicates`` for the output."""
    return DedupIndex.empty(docs.sparkSession).insert(docs).duplicates()


@dataclass(frozen=True)
class DedupIndex:
    """An immutable deduplication index of ``size`` live documents. Every update returns a new index.

    ``members`` has one row per document, ``contents`` one per distinct text, ``groups`` one per text with verified
    duplicates, and ``filters`` one per bucket. Contents and filters are evaluated lazily, so the inserted DataFrames
    must remain readable until the index is saved.
    """

    members: DataFrame
    contents: DataFrame
    groups: DataFrame
    filters: DataFrame
    buckets: int
    bucket_rows: int
    fingerprint_bits: int
    size: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        bucket_rows: int = 1_000_000,
        fingerprint_bits: int = 16,
    ) -> "DedupIndex":
        """Create an empty index whose bucket count grows to limit each task to about ``bucket_rows`` document keys."""
        if not 1 <= fingerprint_bits <= 16:
            raise ValueError(
                f"fingerprint_bits must be between 1 and 16, not {fingerprint_bits}"
            )
        tables = (literal_table(spark, [], ddl) for ddl in _TABLE_SCHEMAS.values())
        return cls(
            *tables, get_partition_count(spark), bucket_rows, fingerprint_bits, 0
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DedupIndex":
        def read_table(name: str, ddl: str) -> DataFrame:
            return spark.read.schema(ddl).parquet(glob_escape(join_path(path, name)))

        settings = read_table("settings", _SETTINGS_SCHEMA).first()
        return cls(
            *(read_table(name, ddl) for name, ddl in _TABLE_SCHEMAS.items()), *settings
        )

    def save(self, path: str) -> "DedupIndex":
        """Write the index to a new directory and reload it. Settings are written last so a partial save never loads."""
        spark = self.members.sparkSession
        for name in ("members", "groups", "filters"):
            getattr(self, name).write.parquet(join_path(path, name))
        by_bucket = self.contents.repartition("bucket").sortWithinPartitions(
            "bucket", "key"
        )
        by_bucket.write.parquet(
            join_path(path, "contents"), partitionBy="bucket", compression="zstd"
        )
        settings = self.buckets, self.bucket_rows, self.fingerprint_bits, self.size
        literal_table(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            join_path(path, "settings")
        )
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> "DedupIndex":
        """Insert every ``(doc_id, text)`` row, including duplicate rows and rows with a null id.

        Null texts are treated as empty, and long texts are compared in full. Other columns are ignored. Empty input
        adds nothing.
        """
        incoming = materialize(_hash_documents(docs).drop("content"))
        index = self._with_room(self.size + (n_incoming := incoming.count()))
        hits = materialize(index._hits(incoming))
        hit_row_keys = broadcast_if_small(
            join_salted(incoming, hits, "key", "copies").select(_row_key()).distinct()
        )
        candidates = _hash_documents(
            docs.select("doc_id", "text", _row_key()).join(hit_row_keys, "row_key")
        )
        candidates = candidates.select(
            "key",
            "content",
            _keep_priority(),
            F.lit(1).alias("copies"),
            F.lit(False).alias("is_known"),
        )
        if index.size:
            candidates = candidates.unionByName(index._holders(hits))
        verified = materialize(
            candidates.groupBy("key", "content")
            .agg(
                *_duplicate_group_aggs(F.sum("copies")),
                F.bool_or("is_known").alias("is_known"),
            )
            .select(_digest(), "keep_id", "group_size", "is_known")
        )

        existing = verified.filter("is_known").select("digest")
        members = index.members.unionByName(incoming)
        new_keys = (
            incoming.select("key", "digest")
            .distinct()
            .join(existing, "digest", "left_anti")
        )
        new_contents = (
            _hash_documents(docs)
            .select("key", "digest", "content")
            .distinct()
            .join(existing, "digest", "left_anti")
        )
        return replace(
            index,
            members=members,
            contents=index.contents.unionByName(
                new_contents.withColumn("bucket", index._bucket)
            ),
            groups=index._regrouped(existing, verified),
            filters=index._changed_filters(new_keys, members, is_added=True),
            size=index.size + n_incoming,
        )

    def delete(self, doc_ids: DataFrame) -> "DedupIndex":
        """Delete documents by ``doc_id``, ignoring unknown ids. Content is removed once no document references it."""
        delete_ids = broadcast_if_small(doc_ids.select("doc_id").distinct())
        affected = (
            self.members.join(delete_ids, "doc_id", "left_semi")
            .select("key", "digest")
            .distinct()
        )
        affected = materialize(affected)
        members = materialize(self.members.join(delete_ids, "doc_id", "left_anti"))
        remaining = members.join(
            broadcast_if_few_rows(affected.select("digest")), "digest", "left_semi"
        )
        remaining = materialize(
            remaining.select("digest", _keep_priority())
            .groupBy("digest")
            .agg(*_duplicate_group_aggs(F.count("*")))
        )
        orphaned = affected.join(remaining, "digest", "left_anti")
        return replace(
            self,
            members=members,
            contents=self.contents.join(
                orphaned.select("digest"), "digest", "left_anti"
            ),
            groups=self._regrouped(affected, remaining),
            filters=self._changed_filters(orphaned, members, is_added=False),
            size=members.count(),
        )

    def duplicates(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each live document.

        Each duplicate group keeps the text with the most code points, breaking ties by smallest id, nulls last. All
        rows with both that id and that content are marked ``kept``. ``text_sha256`` is the hash of the content.
        """
        grouped = join_salted(self.members, self.groups, "digest", "group_size", "left")
        keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
            F.col("keep_id")
        )
        return grouped.select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod("key", F.lit(self.buckets)).alias("bucket")

    def _with_room(self, size: int) -> "DedupIndex":
        """Return the index with materialized filters, adding buckets if ``size`` documents would exceed capacity."""
        if size <= self.buckets * self.bucket_rows:
            return (
                replace(self, filters=materialize(self.filters)) if self.size else self
            )
        resized = replace(self, buckets=math.ceil(2 * size / self.bucket_rows))
        contents = self.contents.withColumn("bucket", resized._bucket)
        return replace(
            resized,
            contents=contents,
            filters=materialize(resized._rebuilt_filters(self.members)),
        )

    def _hits(self, incoming: DataFrame) -> DataFrame:
        """Return each ``key`` that is probably already indexed or repeated in the input, with its incoming ``copies``.

        Keys are pre-aggregated per input batch, so a heavily duplicated text does not skew its bucket.
        """
        bits = self.fingerprint_bits

        def probe_filter(rows: pa.Table, stored_filters: pa.Table) -> pa.Table:
            keys = rows["key"].to_numpy()
            is_hit = flag_probable_duplicates(keys, bits) | (
                rows["copies"].to_numpy() > 1
            )
            for slots in stored_filters["slots"].to_pylist():
                is_hit |= CuckooFilter.from_bytes(slots, bits).contains(keys)
            hits = rows.filter(np.isin(keys, keys[is_hit])).group_by(
                "key", use_threads=False
            )
            return hits.aggregate([("copies", "sum")]).rename_columns(["key", "copies"])

        key_counts = (
            incoming.select("key")
            .mapInArrow(_bundle, "key bigint, copies bigint")
            .select("*", self._bucket)
        )
        by_bucket = key_counts.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
        return by_bucket.applyInArrow(probe_filter, "key bigint, copies bigint")

    def _holders(self, hits: DataFrame) -> DataFrame:
        """Return stored contents for the hit keys, with keep priority and copy count. Only their buckets are read."""
        keys = broadcast_if_few_rows(hits.select("key"))
        (buckets,) = hits.agg(F.collect_set(self._bucket)).first()
        stored = self.contents.filter(F.col("bucket").isin(buckets)).join(
            keys, "key", "left_semi"
        )
        by_digest = self.members.join(keys, "key", "left_semi").groupBy("digest")
        stored = stored.join(
            by_digest.agg(
                F.min(_keep_priority()).alias("claim"), F.count("*").alias("copies")
            ),
            "digest",
        )
        return stored.select(
            "key", "content", "claim", "copies", F.lit(True).alias("is_known")
        )

    def _regrouped(self, stale: DataFrame, updated: DataFrame) -> DataFrame:
        duplicate_groups = updated.filter(F.col("group_size") > 1).select(
            *self.groups.columns
        )
        return self.groups.join(
            stale.select("digest"), "digest", "left_anti"
        ).unionByName(duplicate_groups)

    def _changed_filters(
        self, keys: DataFrame, members: DataFrame, is_added: bool
    ) -> DataFrame:
        """Return the filters with ``keys`` inserted or deleted, rebuilding any that overflow from ``members``."""
        bits = self.fingerprint_bits

        def update_filter(
            bucket: tuple, rows: pa.Table, stored_filters: pa.Table
        ) -> pa.Table:
            bucket_keys = rows["key"].to_numpy()
            slots = b"".join(stored_filters["slots"].to_pylist())
            cuckoo_filter = (
                CuckooFilter.from_bytes(slots, bits)
                if slots
                else CuckooFilter.of(bucket_keys[:0], bits)
            )
            try:
                (cuckoo_filter.insert if is_added else cuckoo_filter.delete)(
                    bucket_keys
                )
                slots = cuckoo_filter.to_bytes()
            except FilterOverflow:
                slots = None
            return pa.table(
                {"bucket": [bucket[0].as_py()], "slots": pa.array([slots], pa.binary())}
            )

        by_bucket = (
            keys.select(self._bucket, "key")
            .groupBy("bucket")
            .cogroup(self.filters.groupBy("bucket"))
        )
        updated = by_bucket.applyInArrow(update_filter, _TABLE_SCHEMAS["filters"])
        if not is_added:
            return updated
        # Safe to broadcast: at most one id per bucket.
        overflowed = F.broadcast(
            updated.filter(F.col("slots").isNull()).select("bucket")
        )
        rebuilt = self._rebuilt_filters(
            members.withColumn("bucket", self._bucket).join(
                overflowed, "bucket", "left_semi"
            )
        )
        return updated.filter(F.col("slots").isNotNull()).unionByName(rebuilt)

    def _rebuilt_filters(self, members: DataFrame) -> DataFrame:
        bits = self.fingerprint_bits

        def rebuild_filter(rows: pa.Table) -> pa.Table:
            rebuilt = CuckooFilter.of(rows["key"].to_numpy(), bits)
            return pa.table(
                {"bucket": rows["bucket"][:1], "slots": [rebuilt.to_bytes()]}
            )

        keys = members.select("key", "digest").distinct().select(self._bucket, "key")
        return keys.groupBy("bucket").applyInArrow(
            rebuild_filter, _TABLE_SCHEMAS["filters"]
        )


def _hash_documents(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    content = F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("content")
    contents = texts.select("doc_id", F.length("text").alias("n_chars"), content)
    return contents.select("*", _digest()).withColumn("key", F.xxhash64("digest"))


def _digest() -> Column:
    return F.unhex(F.sha2("content", 256)).alias("digest")


def _row_key() -> Column:
    """Return a non-null join key derived from ``doc_id``. A hash collision only causes an extra row to be verified."""
    return F.xxhash64(F.col("doc_id").cast("bigint")).alias("row_key")


def _keep_priority() -> Column:
    """Return a sort key whose minimum identifies the document to keep."""
    return F.struct(
        (-F.col("n_chars")).alias("brevity"),
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
    ).alias("claim")


def _duplicate_group_aggs(group_size: Column) -> list[Column]:
    return [F.min("claim")["doc_id"].alias("keep_id"), group_size.alias("group_size")]


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(batch["key"]).flatten(), names=["key", "copies"]
        )
