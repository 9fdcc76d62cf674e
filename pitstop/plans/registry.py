"""Feature-registry jobs: catalog, search, domain reuse, schema checks, masked export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitstop.operators.catalog import (
    coverage,
    domain_overlap,
    feature_catalog as catalog_op,
    pii_policy_columns,
    schema_check,
    search_by_tag,
    search_descriptions,
    stored_columns,
)
from pitstop.operators.entities import FEATURES
from pitstop.plans.snapshots import (
    AS_OF,
    MERCHANT_FEATURE_SNAPSHOT_SQL,
    ORDER_FEATURE_SNAPSHOT_SQL,
    SHOPPER_FEATURE_SNAPSHOT_SQL,
    build_merchant_snapshot,
    build_order_snapshot,
    build_shopper_snapshot,
)
from pitstop.plans.workspace import Tables, store_root
from pitstop.sources import store

CATALOG_SCHEMA = T.StructType([
    T.StructField("feature_name", T.StringType()), T.StructField("feature_version", T.StringType()),
    T.StructField("entity", T.StringType()), T.StructField("data_type", T.StringType()),
    T.StructField("owner", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("domains", T.ArrayType(T.StringType())), T.StructField("n_domains", T.IntegerType()),
    T.StructField("coverage", T.DoubleType()),
])


def _store_entity_snapshots(spark: SparkSession, tables_dir: str, root: str, as_of: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    builds = {
        "shopper": build_shopper_snapshot(t, as_of),
        "merchant": build_merchant_snapshot(t, as_of),
        "order": build_order_snapshot(t, as_of),
    }
    for entity, df in builds.items():
        store.write_snapshot(df, root, entity)
    return {e: store.read_snapshots(spark, root, e, as_of, as_of) for e in builds}


def feature_catalog(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Publish the feature catalog as JSON lines, with coverage measured on the stored snapshots."""
    root = store_root(spark, tables_dir, "feature_catalog")
    snaps = _store_entity_snapshots(spark, tables_dir, root, as_of)
    cov = None
    for entity, df in snaps.items():
        c = coverage(df, entity, FEATURES[entity])
        cov = c if cov is None else cov.unionByName(c)
    cat = catalog_op(Tables(spark, tables_dir).feature_metadata, cov)
    cat.write.mode("overwrite").json(store.catalog_path(root))
    return spark.read.schema(CATALOG_SCHEMA).json(store.catalog_path(root))


def feature_search(spark: SparkSession, tables_dir: str, query: str = " Money") -> DataFrame:
    """Registered features carrying a tag, ignoring case and padding."""
    return search_by_tag(Tables(spark, tables_dir).feature_metadata, query)


def feature_description_search(spark: SparkSession, tables_dir: str, phrase: str = "SPEND") -> DataFrame:
    """Registered features whose description contains a phrase, ignoring case and Unicode form."""
    return search_descriptions(Tables(spark, tables_dir).feature_metadata, phrase)


def domain_feature_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active features each pair of consuming domains shares."""
    return domain_overlap(Tables(spark, tables_dir).feature_metadata)


def snapshot_schema_check(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each active registered feature against the column type stored in its snapshot."""
    root = store_root(spark, tables_dir, "snapshot_schema_check")
    snaps = _store_entity_snapshots(spark, tables_dir, root, as_of)
    cols = [c for entity, df in snaps.items() for c in stored_columns(entity, df)]
    stored = spark.createDataFrame(cols, "_entity string, _column string, _type string")
    return schema_check(Tables(spark, tables_dir).feature_metadata, stored)


def pii_masked_export(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, salt: str = "sx-2025") -> DataFrame:
    """Export the shopper snapshot with personal data hashed, banded or dropped per the registry."""
    t = Tables(spark, tables_dir)
    root = store_root(spark, tables_dir, "pii_masked_export")
    snap = build_shopper_snapshot(t, as_of)
    emails = t.dim_shoppers.select(F.col("uuid").alias("entity_id"), F.col("email").alias("shopper_email"))
    df = snap.join(emails, "entity_id", "left").select(*snap.columns, "shopper_email")
    policy_rows = (
        t.feature_metadata.where((F.col("feature_version") == "v1") & F.col("pii_action").isNotNull())
        .select("feature_name", "pii_action", "band_width").distinct().collect()
    )
    policy = [(r["feature_name"], r["pii_action"], r["band_width"]) for r in policy_rows]
    masked = df.select(*pii_policy_columns(df, policy, salt))
    path = f"{root}/exports/shopper_masked/snapshot_date={as_of}"
    masked.drop("snapshot_date").write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path).withColumn("snapshot_date", F.lit(as_of).cast("date"))
    return out.select(*masked.columns)


# Reference SQL (DuckDB).

FEATURE_SEARCH_SQL = """
SELECT feature_name, feature_version, entity, status FROM feature_metadata
WHERE len(list_filter(tags, lambda t: lower(trim(t)) = 'money')) > 0
"""

DOMAIN_FEATURE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT feature_name, feature_version, domains FROM feature_metadata WHERE status = 'active'),
d AS (SELECT * FROM (VALUES ('credit_risk'), ('debt_collection'), ('fraud')) v(x))
SELECT d1.x AS domain_a, d2.x AS domain_b,
       (SELECT count(*) FROM a WHERE list_contains(a.domains, d1.x) AND list_contains(a.domains, d2.x)) AS n_features
FROM d d1 JOIN d d2 ON d1.x <= d2.x
"""

PII_MASKED_EXPORT_SQL = """
WITH s AS (""" + SHOPPER_FEATURE_SNAPSHOT_SQL + """)
SELECT s.entity_id, s.snapshot_date, s.feature_version, s.created_at,
       CAST(floor(s.shopper_age / 10) * 10 AS BIGINT) AS shopper_age,
       s.shopper_tenure_days, s.shopper_n_orders_lifetime, s.shopper_n_orders_30d, s.shopper_n_orders_90d,
       s.shopper_total_spend_lifetime, s.shopper_total_spend_30d, s.shopper_avg_order_value,
       s.shopper_days_since_last_order,
       CASE WHEN d.email IS NOT NULL THEN sha256('sx-2025' || lower(trim(d.email))) END AS shopper_email
FROM s LEFT JOIN dim_shoppers d ON d.uuid = s.entity_id
"""

_STORED_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, column_name, column_type FROM (DESCRIBE ({sql}))"
    for entity, sql in (("shopper", SHOPPER_FEATURE_SNAPSHOT_SQL), ("merchant", MERCHANT_FEATURE_SNAPSHOT_SQL),
                        ("order", ORDER_FEATURE_SNAPSHOT_SQL))
)

SNAPSHOT_SCHEMA_CHECK_SQL = f"""
WITH cols AS ({_STORED_TYPES_SQL}),
st AS (SELECT entity, column_name,
              CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
                AS stored_type
       FROM cols)
SELECT f.feature_name, f.entity, f.data_type AS declared_type, st.stored_type,
       coalesce(CASE WHEN f.data_type = 'long' THEN 'bigint' ELSE f.data_type END = st.stored_type, false) AS match
FROM feature_metadata f LEFT JOIN st ON st.entity = f.entity AND st.column_name = f.feature_name
WHERE f.status = 'active' AND f.feature_version = 'v1'
"""

_SNAPSHOT_SQL_OF = {"shopper": SHOPPER_FEATURE_SNAPSHOT_SQL, "merchant": MERCHANT_FEATURE_SNAPSHOT_SQL,
                    "order": ORDER_FEATURE_SNAPSHOT_SQL}

_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, '{f}' AS feature_name, CAST(count({f}) AS DOUBLE) / count(*) AS coverage FROM {entity}_snap"
    for entity in _SNAPSHOT_SQL_OF for f in FEATURES[entity]
)

FEATURE_CATALOG_SQL = f"""
WITH {", ".join(f"{e}_snap AS ({sql})" for e, sql in _SNAPSHOT_SQL_OF.items())},
cov AS ({_COVERAGE_SQL})
SELECT f.feature_name, f.feature_version, f.entity, f.data_type, f.owner, f.status, f.description,
       list_sort(list_distinct(list_filter(list_transform(f.tags, lambda t: lower(trim(t))), lambda t: t <> ''))) AS tags,
       list_sort(list_distinct(f.domains)) AS domains,
       CAST(len(list_distinct(f.domains)) AS INTEGER) AS n_domains,
       CASE WHEN f.feature_version = 'v1' THEN cov.coverage END AS coverage
FROM feature_metadata f LEFT JOIN cov ON cov.entity = f.entity AND cov.feature_name = f.feature_name
"""
