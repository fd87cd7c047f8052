"""Whole-table reads through a JDBC connection string.

The table defaults to the first one the database lists (with a warning).
Large tables are read in parallel by range-splitting a numeric column.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from tabweave.sources.routing import SQL_PREFIXES

# Connection-string schemes and the JDBC URL prefix each maps to.
JDBC_PREFIX = {"sqlite://": "jdbc:sqlite:", "postgresql://": "jdbc:postgresql://",
               "postgres://": "jdbc:postgresql://", "mysql://": "jdbc:mysql://",
               "mssql://": "jdbc:sqlserver://", "oracle://": "jdbc:oracle:thin:@//",
               "redshift://": "jdbc:redshift://"}


def jdbc_url(conn: str) -> str:
    """Map a connection string to a JDBC URL; ``jdbc:`` URLs pass unchanged."""
    c = conn.strip()
    if c.lower().startswith("jdbc:"):
        return c
    for p in SQL_PREFIXES:
        if c.lower().startswith(p):
            return JDBC_PREFIX[p] + c[len(p):]
    raise ValueError(f"not a database connection string: {conn!r}")


def list_tables(spark: SparkSession, url: str, properties: dict | None = None) -> list[str]:
    """User tables the database lists through JDBC metadata, in listed order."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        rs = conn.getMetaData().getTables(None, None, "%", ["TABLE"])
        names = []
        while rs.next():
            schema = rs.getString("TABLE_SCHEM")
            name = rs.getString("TABLE_NAME")
            names.append(f"{schema}.{name}" if schema else name)
        return names
    finally:
        conn.close()


def read_table(spark: SparkSession, conn: str, table: str | None = None,
               properties: dict | None = None, partition_column: str | None = None,
               num_partitions: int = 8) -> DataFrame:
    """Read one whole table; without a name, the first listed table is used."""
    url = jdbc_url(conn)
    if table is None:
        tables = list_tables(spark, url, properties)
        if not tables:
            raise ValueError(f"no tables found at {conn!r}")
        table = tables[0]
        warnings.warn(f"no table named; reading the first table {table!r}")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, "
                                   f"MAX({partition_column}) AS hi FROM {table}")
                  .load().collect()[0])
        if bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(bounds["lo"]))
                      .option("upperBound", str(bounds["hi"]))
                      .option("numPartitions", str(num_partitions)))
    return reader.load()
