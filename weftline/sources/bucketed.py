"""Hash-bucketed tables that support key lookups without a full scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.operators.skew import skew_join
from weftline.settings import ROWS_PER_BUCKET
from weftline.sources.scratch import materialize
from weftline.sources.versioned import LoadId, VersionedTable

# Caps the directories per part and the bucket ids that a lookup collects to the driver.
MAX_BUCKETS = 2**16


class BucketedTable(VersionedTable):
    """A ``VersionedTable`` in which each part is partitioned by hash bucket of ``key``.

    The bucket count scales with the size of the part, so lookup cost stays roughly constant as
    the table grows. An append merges in the newest parts unless they are much larger than it,
    which keeps both the part count and the write amplification logarithmic.
    The optional ``compact`` function can drop superseded rows during such a merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._compact = compact

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the key column of ``keys``. Evaluates ``keys`` twice."""
        keys = keys.select(F.col(self._key).cast(self.schema[self._key].dataType))
        head = self.head()
        if not head.parts:
            return self.read()
        # Bucket counts are powers of two, so the bucket id at the largest count determines the rest.
        max_n_buckets = max(layout["n_buckets"] for layout in head.layouts.values())
        bucket_ids = [
            bucket
            for (bucket,) in keys.select(self._bucket(max_n_buckets))
            .distinct()
            .collect()
        ]
        bucket_dirs = [
            f"{part}/bucket={bucket}"
            for part, layout in head.layouts.items()
            for bucket in {bucket_id % layout["n_buckets"] for bucket_id in bucket_ids}
            - set(layout["empty"])
        ]
        rows = self._read_folders(bucket_dirs)
        matched_rows = skew_join(
            rows, keys.distinct(), self._key, "left_semi", by=rows.columns
        )
        return matched_rows.select(*rows.columns)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(n_buckets)).alias("bucket")

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{name}" for name in names))

    def _write(self, rows: DataFrame, load: LoadId | None, keep_rows: bool) -> None:
        head = self.head()
        if head.includes(load):
            return
        incoming = materialize(self.conform(rows))
        retained_parts = list(head.parts) if keep_rows else []
        merged_parts = []
        n_rows = incoming.rows
        while (
            retained_parts and head.layouts[retained_parts[-1]]["n_rows"] <= 2 * n_rows
        ):
            merged_parts.append(retained_parts.pop())
            n_rows += head.layouts[merged_parts[-1]]["n_rows"]
        rows = incoming.frame.union(self._read_folders(merged_parts))
        temp_tables = [incoming]
        if merged_parts and self._compact:
            temp_tables.append(materialize(self._compact(rows)))
            rows = temp_tables[-1].frame
            n_rows = temp_tables[-1].rows
        n_buckets = min(
            2 ** (n_rows // ROWS_PER_BUCKET.of(self.spark)).bit_length(), MAX_BUCKETS
        )

        # Ending the sort key with a row hash lets range partitioning spread a hot key across tasks and files.
        part_dir = self._new_part()
        rows = rows.select("*", self._bucket(n_buckets))
        rows = rows.orderBy("bucket", self._key, F.xxhash64(*self.schema.names))
        rows.write.partitionBy("bucket").parquet(part_dir.path)
        for temp_table in temp_tables:
            temp_table.discard()

        written_names = set(self._files.names_in(part_dir.path))
        empty_buckets = [
            bucket
            for bucket in range(n_buckets)
            if f"bucket={bucket}" not in written_names
        ]
        layouts = {part: head.layouts[part] for part in retained_parts}
        layouts[part_dir.name] = {
            "n_rows": n_rows,
            "n_buckets": n_buckets,
            "empty": empty_buckets,
        }
        self._publish(
            head, replace(head.followed_by(list(layouts), load), layouts=layouts)
        )
