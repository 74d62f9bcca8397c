"""Exact semi and anti joins that shuffle only the rows that may match.

Small key sets are broadcast directly, and large ones as a Bloom filter. Rows rejected by the filter
cannot match and skip the shuffle; the remaining rows are joined to the keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length

from hourbook.functions.columns import holds, all_not_null
from hourbook.operators.bloom import BloomFilter
from hourbook.operators.joins import join_lookup
from hourbook.sources.storage import materialize_with_metrics

BROADCAST_BYTES = 64 << 20

_BYTES_PER_KEY = 48


class KeySet:
    """The distinct values of a column of any primitive type, used for membership tests.

    ``broadcast_bytes`` is an approximate limit on the broadcast size and never affects results.
    Null is never a member of the set.
    """

    def __init__(self, df: DataFrame, key: str, broadcast_bytes: int = BROADCAST_BYTES):
        key_bytes = octet_length(col(key).cast("string")) + _BYTES_PER_KEY
        distinct_keys = df.select(key).filter(all_not_null(key)).distinct()
        self._keys, (key_count, total_bytes) = materialize_with_metrics(
            distinct_keys, count("*"), F.sum(key_bytes)
        )
        self._key = key
        self._filter = None
        if (total_bytes or 0) <= broadcast_bytes:
            self._keys = broadcast(self._keys)
        elif bloom_filter := BloomFilter.of(self._keys, key_count, broadcast_bytes):
            self._filter = bloom_filter.stored()

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return join_lookup(self._candidates(df), self._keys, self._key, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (anti join)."""
        return self.mark(df, "_is_member").filter("not _is_member").drop("_is_member")

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key is in the set."""
        members = self._keys.withColumn(name, lit(True))
        joined = join_lookup(self._candidates(df), members, self._key, "left")
        flagged = joined.withColumn(name, holds(col(name)))
        if not self._filter:
            return flagged
        return flagged.union(self._filter.rejected(df).withColumn(name, lit(False)))

    def _candidates(self, df: DataFrame) -> DataFrame:
        return self._filter.admitted(df) if self._filter else df
