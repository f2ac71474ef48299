"""Salted joins for skewed data, where a few hot keys account for a large share of the rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 200


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a join key, stored as a mapping from key hash to number of salt buckets."""

    key: str
    salts: dict[int, int]

    @classmethod
    def of(cls, key_counts: DataFrame, key: str, count_col: str) -> "HotKeys":
        """Detect hot keys from per-key row counts. There are always fewer hot keys than shuffle partitions."""
        key_counts = key_counts.select(key, count_col)
        num_partitions = int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_partition = F.greatest(
            key_counts.agg(F.sum(count_col) / num_partitions).scalar(),
            F.lit(MIN_HOT_ROWS),
        )
        salt_counts = key_counts.select(
            F.xxhash64(key),
            F.ceil(F.col(count_col) / rows_per_partition).alias("salts"),
        )
        return cls(key, dict(salt_counts.where(F.col("salts") > 1).collect()))

    def join(
        self, left: DataFrame, right: DataFrame, salt_by: Column, how: str = "inner"
    ) -> DataFrame:
        """Join on the key. Hot-key rows are salted by the hash of `salt_by` in `left` and replicated in `right`."""
        if not self.salts:
            return left.join(right, self.key, how)
        salts_by_hash = F.create_map(
            *(
                F.lit(value).cast("long")
                for entry in self.salts.items()
                for value in entry
            )
        )
        num_salts = F.coalesce(
            F.try_element_at(salts_by_hash, F.xxhash64(self.key)), F.lit(1)
        )
        salt_col = unique_column_name(left, "_salt")
        salted = left.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), num_salts))
        replicated = right.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [self.key, salt_col], how).drop(salt_col)
