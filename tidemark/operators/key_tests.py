"""Not-null and uniqueness tests on the key of a table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import join_summary


@dataclass(frozen=True, eq=False)
class KeyConstraints:
    """Key tests for one model: not-null on each key column and, if ``unique``, no duplicate keys.

    Attributes:
        model: the name that results are reported under.
        key: mapping from the label used in test names to the key column.
        unique: whether the key must be unique. Nulls compare equal in this test.
    """

    model: str
    key: Mapping[str, str]
    unique: bool = True

    @property
    def _not_null_tests(self) -> dict[str, str]:
        return {f"{label}_not_null": column for label, column in self.key.items()}

    def run(self, df: DataFrame) -> DataFrame:
        """Evaluate all tests in one pass and return one row per test.

        ``failures`` counts null rows for a not-null test, and duplicated keys for uniqueness.
        """
        row_count = F.col("count")
        failure_counts = {
            test_name: F.sum(F.when(F.col(column).isNull(), row_count))
            for test_name, column in self._not_null_tests.items()
        }
        if self.unique:
            failure_counts["_".join([*self.key, "unique"])] = F.count_if(row_count > 1)
        results = [
            F.struct(
                F.lit(test_name).alias("test_name"),
                F.zeroifnull(count).alias("failures"),
            )
            for test_name, count in failure_counts.items()
        ]
        return (
            df.groupBy(*self.key.values())
            .count()
            .agg(
                F.zeroifnull(F.sum(row_count)).alias("rows_checked"),
                F.array(*results).alias("all"),
            )
            .select(F.lit(self.model).alias("model"), "rows_checked", F.inline("all"))
            .select("model", "test_name", "rows_checked", "failures")
            .withColumn("passed", F.col("failures") == 0)
        )

    def failing_rows(self, df: DataFrame, test_name: str) -> DataFrame:
        """Return the rows that fail one test, as ``model``, ``test_name`` and ``row`` (JSON)."""
        if test_name in self._not_null_tests:
            failing_df = df.where(F.col(self._not_null_tests[test_name]).isNull())
        else:
            keyed_df = df.withColumn("_key", F.struct(*self.key.values()))
            duplicate_keys_df = (
                keyed_df.groupBy("_key").count().where(F.col("count") > 1)
            )
            failing_df = join_summary(
                keyed_df, duplicate_keys_df, ["_key"], "left_semi"
            )
        return failing_df.select(
            F.lit(self.model).alias("model"),
            F.lit(test_name).alias("test_name"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
                "row"
            ),
        )
