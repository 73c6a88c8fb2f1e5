"""A salted join that handles skewed keys regardless of the session's adaptive query execution settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rxspark.runtime import get_shuffle_partitions

# Keys with at most this many rows are not worth salting.
_MIN_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame,
    totals_df: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `totals_df` on `join_key`, salting hot keys to spread their rows across tasks.

    `totals_df` must be materialised with one row per key, where `count_col` is that key's row count in
    `df`. A key gets one salt per partition's worth of rows, so there are fewer hot keys than shuffle
    partitions and they are safe to broadcast. `how` is 'inner' or 'left'.
    """
    total_rows = totals_df.select(F.sum(count_col)).first()[0] or 0
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, total_rows // get_shuffle_partitions(df.sparkSession) + 1
    )
    num_salts = greatest(ceil(col(count_col) / rows_per_salt), lit(1))
    hot_keys_df = totals_df.filter(num_salts > 1).select(
        join_key, num_salts.alias("_salts")
    )
    salt = pmod(xxhash64(*df.columns), coalesce("_salts", lit(1)))
    salted_df = df.join(broadcast(hot_keys_df), join_key, "left").withColumn(
        "_salt", salt
    )
    replicated_df = totals_df.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop(
        "_salt", "_salts"
    )
