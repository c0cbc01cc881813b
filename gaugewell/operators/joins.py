"""Many-to-one joins against a lookup table, for inputs whose join keys may be heavily skewed."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from gaugewell.sources.storage import Storage

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
SALTS = 16
# For lookup tables with nearly one key per input row, where replication would cost more than salting saves.
FEW_SALTS = 4

_ROW_OVERHEAD_BYTES = 32
# Upper bound on the compression ratio; rows with distinct keys stay far below it.
_MAX_COMPRESSION = 1000
_MAX_TINY_FILES = 8


def _has_tiny_files(stored_df: DataFrame, limit_bytes: int) -> bool:
    """Return whether a table's files are so far below ``limit_bytes`` that no Spark job is needed to measure it."""
    files = [unquote(uri) for uri in stored_df.inputFiles()]
    if not 0 < len(files) <= _MAX_TINY_FILES:
        return False
    return (
        sum(Storage(stored_df.sparkSession, path).size(path) for path in files)
        * _MAX_COMPRESSION
        <= limit_bytes
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` in one pass, erring on the high side."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return rows.agg(F.sum(row_bytes)).collect()[0][0] or 0


def fits_broadcast(
    stored_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Return whether a table's estimated size is at most ``limit_bytes``."""
    return (
        _has_tiny_files(stored_df, limit_bytes)
        or _estimate_size_bytes(stored_df) <= limit_bytes
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Perform an inner or left join that distributes each key's rows across ``salts`` tasks.

    The salt is a hash of the row, so it is deterministic across task retries. Both sides get a new shuffle,
    which also lets adaptive query execution split any partition that is still skewed; it cannot when one side
    comes directly from an aggregation on the join key.
    """
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(*hashable_columns), lit(salts))
    )
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1).cast("bigint")))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salts: int = SALTS,
) -> DataFrame:
    """Join a table or stream to a stored lookup table, using a broadcast join if it fits and a salted join otherwise.

    The salted join is always a sort-merge join. Spark estimates table size from compressed files, and would otherwise
    broadcast the table that was just found too large, replicated once per salt.
    """
    if fits_broadcast(lookup_df, broadcast_limit):
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df.hint("merge"), join_keys, how, salts)
