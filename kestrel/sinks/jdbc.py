"""Upserting each sensor's latest temperature into a SQL table without a
unique key: every row of an id is updated, or one row is inserted.

The table-level result is computed in Spark (``upserted_table``) and the
database write is a staging-table load followed by one transaction in
the database, so replaying a batch leaves the same table and no row passes
through the driver.  Readings whose temperature is NaN or infinite cannot be
stored in a SQL ``DOUBLE`` column; they are returned for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAME = "table_1"


def storable(temperature) -> F.Column:
    return ~F.isnan(temperature) & (F.abs(temperature) != float("inf"))


def split_storable(readings: DataFrame):
    """``(storable, unstorable)`` readings."""
    ok = storable(F.col("temperature"))
    return readings.where(ok), readings.where(~ok)


def latest_values(readings: DataFrame, *, key: str = "id", order=("seq",)) -> DataFrame:
    """``f1, f2``: each id's last storable temperature."""
    good, _ = split_storable(readings)
    order_struct = F.struct(*[F.col(c) for c in order])
    return good.groupBy(key).agg(F.max_by(F.col("temperature"), order_struct).alias("f2")) \
        .select(F.col(key).alias("f1"), "f2")


def upserted_table(table: DataFrame, latest: DataFrame) -> DataFrame:
    """The whole table after the upsert: matched rows take the new value
    (duplicates included), unmatched ids get one new row, others stay."""
    new = latest.select(F.col("f1").alias("_k"), F.col("f2").alias("_v"))
    updated = table.join(new, table["f1"] == new["_k"], "left").select(
        "f1", F.when(F.col("_k").isNotNull(), F.col("_v")).otherwise(F.col("f2")).alias("f2"))
    inserted = latest.join(table.select("f1").distinct(), on="f1", how="left_anti").select("f1", "f2")
    return updated.unionByName(inserted)


def write_jdbc_upsert(spark: SparkSession, latest: DataFrame, *, url: str, table: str = TABLE_NAME,
                      staging: str | None = None, properties: dict | None = None, quote: str = '"') -> None:
    """Load ``latest`` into a staging table, then update all rows of the ids that ``table``
    has and insert the others, in one transaction inside the database.

    Column names are quoted with ``quote`` as Spark's JDBC writer creates them (a backtick on
    MySQL).  The id column of the staging table is as wide as the longest id.
    """
    import uuid

    props = dict(properties or {})
    # A staging table of this call only, dropped again after the merge.
    own_staging = staging is None
    staging = staging or f"{table}_stage_{uuid.uuid4().hex[:12]}"
    width = max(255, latest.agg(F.max(F.length("f1"))).first()[0] or 0)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    st = conn.createStatement()
    f1, f2 = f"{quote}f1{quote}", f"{quote}f2{quote}"
    try:
        latest.write.mode("errorifexists").option("createTableColumnTypes", f"f1 VARCHAR({width})").jdbc(
            url, staging, properties=props)
        conn.setAutoCommit(False)
        st.executeUpdate(
            f"UPDATE {table} SET {f2} = (SELECT s.{f2} FROM {staging} s WHERE s.{f1} = {table}.{f1}) "
            f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{f1} = {table}.{f1})")
        st.executeUpdate(
            f"INSERT INTO {table} ({f1}, {f2}) SELECT s.{f1}, s.{f2} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{f1} = s.{f1})")
        conn.commit()
    except Exception:
        if not conn.getAutoCommit():
            conn.rollback()
            conn.setAutoCommit(True)
        if own_staging and _has_table(conn, staging):
            st.executeUpdate(f"DROP TABLE {staging}")
        conn.close()
        raise
    st.executeUpdate(f"DROP TABLE {staging}")
    conn.commit()
    conn.close()


def _has_table(conn, name: str) -> bool:
    """Whether the database has a table of this name, in whatever case it keeps names."""
    return any(conn.getMetaData().getTables(None, None, n, None).next() for n in (name, name.upper(), name.lower()))
