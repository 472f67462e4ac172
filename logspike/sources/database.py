"""Relational database access over JDBC. The JDBC driver jar must be on Spark's classpath."""

import os
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

USER_ENV_VAR = "LOGSPIKE_DB_USER"
PASSWORD_ENV_VAR = "LOGSPIKE_DB_PASSWORD"
CLASS_ENV_VAR = "LOGSPIKE_DB_CLASS"


@dataclass(frozen=True)
class Database:
    """A JDBC ``url``, its ``properties``, and the maximum concurrent ``connections`` per job."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_environment(cls, url: str) -> "Database":
        """Create a ``Database`` for ``url`` with properties from environment variables.

        This keeps credentials off the command line and out of logs.
        """
        env_vars = {
            "user": USER_ENV_VAR,
            "password": PASSWORD_ENV_VAR,
            "driver": CLASS_ENV_VAR,
        }
        properties = {
            key: os.environ[name]
            for key, name in env_vars.items()
            if name in os.environ
        }
        return cls(url, properties)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read ``table`` in parallel, partitioned by ``cik`` range. Filters are pushed down."""
        [cik] = self._spelled(spark, table, ["cik"])
        bounds_query = (
            f"(SELECT MIN({cik}) AS lowest, MAX({cik}) AS highest FROM {table}) bounds"
        )
        return _cast_to_schema(
            self._in_ranges(spark, table, *self._scan(spark, bounds_query).first()),
            schema,
        )

    def read_greatest(
        self, spark: SparkSession, table: str, schema: StructType, column: str
    ) -> DataFrame:
        """Read only the rows with the current maximum value of ``column``.

        The maximum is fetched once, so all partitions and scans agree on it even while newer rows
        are written.
        """
        quoted_col, cik = self._spelled(spark, table, [column, "cik"])
        summary = self._scan(
            spark,
            f"(SELECT MAX({quoted_col}) AS newest, MIN({cik}) AS lowest, MAX({cik}) AS highest "
            f"FROM {table} WHERE {quoted_col} = (SELECT MAX({quoted_col}) FROM {table})) latest_rows",
        )
        summary = summary.withColumn(
            "newest", col("newest").cast(schema[column].dataType)
        )
        max_value, *bounds = summary.toArrow().to_pylist()[0].values()
        df = self._in_ranges(spark, table, *bounds)
        return _cast_to_schema(df.filter(col(column) == lit(max_value)), schema)

    def insert_missing(self, df: DataFrame, table: str, key: Sequence[str]) -> None:
        """Insert the rows whose ``key`` is not already in ``table``, creating the table if needed.

        A task retried after its commit writes duplicate rows. Executors therefore write to a
        staging table unique to this call, and one statement inserts its distinct rows into ``table``.
        """
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self._append(df.limit(0), table)
        self._append(df.limit(0), staging_table)
        target_cols = dict(zip(df.columns, self._spelled(spark, table, df.columns)))
        key_condition = " AND ".join(
            f"kept.{target_cols[name]} = fresh.{self._quoted(name)}" for name in key
        )
        try:
            self._append(df, staging_table)
            self._execute(
                spark,
                f"INSERT INTO {table} ({', '.join(target_cols.values())}) "
                f"SELECT DISTINCT * FROM {staging_table} fresh "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} kept WHERE {key_condition})",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def _in_ranges(
        self, spark: SparkSession, table: str, *bounds: int | None
    ) -> DataFrame:
        lower_bound, upper_bound = (int(bound or 0) for bound in bounds)
        return self._scan(
            spark, table, "cik", lower_bound, upper_bound, self.connections
        )

    def _scan(
        self, spark: SparkSession, table: str, *partition_args: str | int
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, *partition_args, properties=self.properties
        )

    def _append(self, df: DataFrame, table: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        # Spark maps strings to a LOB type by default, which some databases cannot compare.
        column_types = [
            f"{f.name} VARCHAR(1024)" for f in df.schema if f.dataType == StringType()
        ]
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, table, "append", self.properties)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _spelled(
        self, spark: SparkSession, table: str, columns: Sequence[str]
    ) -> list[str]:
        """Return ``columns`` as quoted SQL identifiers, matching their case in ``table``."""
        actual_names = {name.lower(): name for name in self._scan(spark, table).columns}
        return [self._quoted(actual_names[name]) for name in columns]

    def _quoted(self, name: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote}{name}{quote}"


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))
