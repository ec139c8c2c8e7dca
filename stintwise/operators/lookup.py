"""Size- and skew-aware joins of per-key summaries back to their source rows.

Per-race and per-stint summaries grow with the data, so they cannot always be broadcast. A single race
may hold a third of all laps, so a plain shuffle join can be heavily skewed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from stintwise.operators.groups import find_hot_groups
from stintwise.runtime import (
    get_broadcast_threshold,
    checkpoint,
    get_hot_group_threshold,
)
from stintwise.schema import RACE_KEYS
from stintwise.validation import get_existing_columns

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows and is not salted.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 65_536
_ROW_ID_COLUMNS = ["doc_id", "msg_offset"]
_MAX_LISTED_RACES = 1_000


class LookupTable:
    """A lookup table with one row per key, checkpointed and sized once for reuse across joins.

    The table is broadcast if its estimated size is within the threshold. Otherwise both sides are shuffled,
    and each hot key is salted in proportion to its row count. Joins are null-safe.
    """

    def __init__(self, summary: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = checkpoint(summary)
        size_bytes = _estimate_size_bytes(self.table)
        self.is_empty = size_bytes == 0
        self.fits_broadcast = size_bytes <= get_broadcast_threshold(
            summary.sparkSession
        )

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to `rows` on its keys. `how` is 'left', 'inner', 'semi' or 'anti'."""
        return self.joiner(rows, how)(self.table)

    def joiner(
        self, rows: DataFrame, how: str = "left"
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins successive versions of the table to `rows`, like `attach`.

        Versions must have the same keys and differ only in numeric values. This lets iterative algorithms
        estimate the table size and find the hot keys of `rows` once instead of on every iteration.
        """
        if self.fits_broadcast:
            return lambda table: _join(rows, broadcast(table), self.keys, how)

        key_hash = xxhash64(*self.keys).alias("_key_hash")
        salt_count_sql = f"least(ceil(group_rows / {get_hot_group_threshold(rows.sparkSession)}), {_MAX_SALTS}) AS _salts"
        hot_keys = (
            find_hot_groups(rows, [key_hash])
            .orderBy(desc("group_rows"))
            .limit(_MAX_SALTED_KEYS)
        )
        hot_keys = broadcast(
            checkpoint(hot_keys.selectExpr("_key_hash", salt_count_sql))
        )

        def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            joined = df.select("*", key_hash).join(hot_keys, "_key_hash", "left")
            return joined.selectExpr(*df.columns, f"{salt_sql} AS _salt")

        # The salt is deterministic, so a retried task sends each row to the same partition.
        # Exact duplicates without an ID therefore share a salt; adaptive query execution splits such partitions.
        id_columns_sql = ", ".join(
            get_existing_columns(rows, _ROW_ID_COLUMNS) or rows.columns
        )
        salted = with_salt(
            rows, f"pmod(xxhash64({id_columns_sql}), coalesce(_salts, 1))"
        )
        all_salts_sql = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        return lambda table: _join(
            salted, with_salt(table, all_salts_sql), [*self.keys, "_salt"], how
        ).drop("_salt")


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `summary`, which must have one row per key, to `rows`. See `LookupTable`."""
    return LookupTable(summary, keys).attach(rows, how)


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small_fn: Callable[..., DataFrame],
    hot_fn: Callable[..., DataFrame],
    *args,
) -> DataFrame:
    """Apply `hot_fn` to rows in hot groups and `small_fn` to the rest, then union the results. Both receive `args`."""
    hot_keys = LookupTable(find_hot_groups(rows, keys).select(*keys), keys)
    if hot_keys.is_empty:
        return small_fn(rows, *args)
    return small_fn(hot_keys.attach(rows, "anti"), *args).unionByName(
        hot_fn(hot_keys.attach(rows, "semi"), *args)
    )


def in_races_of(load: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter `rows` to the races present in `load`.

    Uses an IN filter to enable file skipping, falling back to a semi join when there are too many races.
    """
    races = load.select(*RACE_KEYS).distinct()
    race_ids = [row.race_id for row in races.take(_MAX_LISTED_RACES + 1)]
    if len(race_ids) > _MAX_LISTED_RACES:
        return attach(rows, races, RACE_KEYS, "semi")
    race_ids_sql = (
        ", ".join(str(race_id) for race_id in race_ids if race_id is not None) or "NULL"
    )
    return rows.filter(
        f"race_id IN ({race_ids_sql})"
        + (" OR race_id IS NULL" if None in race_ids else "")
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the size of a flat `table` as a hash table: 8 bytes per value, plus string data and index overhead."""
    string_lengths = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes_sql = " + ".join([f"{8 * len(table.columns) + 40}L", *string_lengths])
    return table.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
