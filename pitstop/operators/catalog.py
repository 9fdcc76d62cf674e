"""The feature registry: catalog, search, domain overlap, schema checks and PII policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstop.functions.text import fold_literal, fold_text, norm_tag, salted_sha256

DOMAINS = ["credit_risk", "debt_collection", "fraud"]


def normalised_tags(tags: Column) -> Column:
    """Tags trimmed and lower-cased, empty ones removed, distinct, sorted."""
    t = F.transform(tags, lambda x: norm_tag(x))
    return F.array_sort(F.array_distinct(F.filter(t, lambda x: (x != "") & x.isNotNull())))


def coverage(snapshot: DataFrame, entity: str, features: list[str]) -> DataFrame:
    """Share of non-NULL values per feature column: ``(entity, feature_name, coverage)``."""
    wide = snapshot.agg(F.count(F.lit(1)).alias("_n"), *[F.count(f).alias(f"_c{i}") for i, f in enumerate(features)])
    rows = F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.lit(f).alias("feature_name"),
                 F.try_divide(F.col(f"_c{i}").cast("double"), F.col("_n").cast("double")).alias("coverage"))
        for i, f in enumerate(features)
    ])
    return wide.select(F.inline(rows))


def feature_catalog(metadata: DataFrame, coverages: DataFrame, version: str = "v1") -> DataFrame:
    """One row per registered feature and version, with normalised tags, domains and coverage."""
    m = metadata.select(
        "feature_name", "feature_version", "entity", "data_type", "owner", "status", "description",
        normalised_tags(F.col("tags")).alias("tags"),
        F.array_sort(F.array_distinct(F.col("domains"))).alias("domains"),
    ).withColumn("n_domains", F.size("domains").cast("int"))
    cov = coverages.withColumn("feature_version", F.lit(version))
    # coverage has one row per snapshot column: bounded by the tables' width
    return m.join(F.broadcast(cov), ["entity", "feature_name", "feature_version"], "left").select(
        "feature_name", "feature_version", "entity", "data_type", "owner", "status", "description",
        "tags", "domains", "n_domains", "coverage",
    )


def search_by_tag(metadata: DataFrame, query: str) -> DataFrame:
    """Features with a tag equal to ``query`` after trimming and lower-casing both."""
    q = query.strip().lower()
    if not q:
        return metadata.where(F.lit(False)).select("feature_name", "feature_version", "entity", "status")
    hit = F.exists(F.col("tags"), lambda t: norm_tag(t) == F.lit(q))
    return metadata.where(hit).select("feature_name", "feature_version", "entity", "status")


def search_descriptions(metadata: DataFrame, phrase: str) -> DataFrame:
    """Features whose description contains ``phrase`` after NFC and case folding."""
    p = fold_literal(phrase)
    d = metadata.where(F.col("description").isNotNull())
    return d.where(F.contains(fold_text(F.col("description")), F.lit(p))).select(
        "feature_name", "feature_version", "description"
    )


def domain_overlap(metadata: DataFrame, domains: list[str] = DOMAINS) -> DataFrame:
    """Active features shared by each pair of domains (``a <= b``), the pair with itself included."""
    active = metadata.where(F.col("status") == "active")
    fv = F.struct("feature_name", "feature_version")
    pairs = [(a, b) for i, a in enumerate(sorted(domains)) for b in sorted(domains)[i:]]
    aggs = [
        F.count_distinct(F.when(F.array_contains("domains", a) & F.array_contains("domains", b), fv)).alias(f"_p{k}")
        for k, (a, b) in enumerate(pairs)
    ]
    wide = active.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("domain_a"), F.lit(b).alias("domain_b"), F.col(f"_p{k}").cast("long").alias("n_features"))
        for k, (a, b) in enumerate(pairs)
    ])))


TYPE_SYNONYMS = {"long": "bigint", "integer": "int", "short": "smallint", "byte": "tinyint", "float": "float"}


def canonical_type(name: Column) -> Column:
    t = F.lower(F.regexp_replace(name, r"\s+", ""))
    expr = t
    for k, v in TYPE_SYNONYMS.items():
        expr = F.when(t == k, F.lit(v)).otherwise(expr)
    return expr


def stored_columns(entity: str, snapshot: DataFrame) -> list[tuple[str, str, str]]:
    """``(entity, column, type)`` of a stored snapshot, from its schema."""
    return [(entity, f.name, f.dataType.simpleString()) for f in snapshot.schema.fields]


def schema_check(metadata: DataFrame, stored: DataFrame, version: str = "v1") -> DataFrame:
    """Active registered features against the column types actually stored."""
    m = metadata.where((F.col("status") == "active") & (F.col("feature_version") == version))
    j = m.join(F.broadcast(stored), (m["entity"] == stored["_entity"]) & (m["feature_name"] == stored["_column"]), "left")
    return j.select(
        "feature_name", "entity", F.col("data_type").alias("declared_type"), F.col("_type").alias("stored_type"),
        F.coalesce(canonical_type(F.col("data_type")) == canonical_type(F.col("_type")), F.lit(False)).alias("match"),
    )


def pii_policy_columns(df: DataFrame, policy: list[tuple[str, str, int | None]], salt: str) -> list[Column]:
    """Columns of ``df`` with each policy applied: ``hash``, ``band`` or ``drop``.

    ``policy`` holds ``(column, action, band_width)``; the list is the
    registry's entries for this table, bounded by its number of columns.
    Hashed text is trimmed and lower-cased first so the same address always
    gives the same pseudonym; NULL stays NULL.
    """
    rules = {c: (a, w) for c, a, w in policy if c in df.columns}
    out = []
    for c in df.columns:
        action, width = rules.get(c, (None, None))
        if action == "drop":
            continue
        if action == "hash":
            v = F.lower(F.regexp_replace(F.col(c).cast("string"), r"^\s+|\s+$", ""))
            out.append(F.when(F.col(c).isNotNull(), salted_sha256(v, salt)).alias(c))
        elif action == "band" and width:
            out.append((F.floor(F.col(c) / F.lit(width)) * F.lit(width)).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return out
