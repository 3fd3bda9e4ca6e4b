"""Pseudonymization of job identifiers.

Two label schemes are supported:

* **Keyed hash** (default): ``<feature>_<hex HMAC-SHA256(salt, "<feature>:<value>")>``.
  Labels depend only on the salt and the value, so they are computed row by
  row with native ``sha2`` expressions: no map, join or shuffle is needed, and
  runs with the same salt agree whatever the row order or partitioning.
* **Sequential**: ``<feature>_0, <feature>_1, ...`` in order of first
  appearance, continuing a stored map across batches. Numbering needs a global
  order, computed with :func:`joblens.operators.ranking.positions`.

Maps are long tables ``(feature, value, label)``, one row per distinct value;
they are never collected to the driver (the ``jid`` map has a row per job).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joblens import config
from joblens.functions.hmac import hmac_label, padded_keys, redact_keys
from joblens.operators.ranking import positions
from joblens.sources.tables import resolve_aliases


def _check_salt(spark: SparkSession, salt: str) -> None:
    padded_keys(salt)
    redact_keys(spark)


def feature_values(df: DataFrame, features: list[str] = config.ID_FEATURES,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """Unpivot identifier columns into ``(feature, value)`` rows (nulls kept).

    ``extra`` maps output names to columns carried along with every row.
    """
    df = resolve_aliases(df)
    extra = extra or {}
    return df.select(
        *[c.alias(n) for n, c in extra.items()],
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features
        ])).alias("_fv"),
    ).select(*extra.keys(), "_fv.feature", "_fv.value")


def hmac_pseudonymize(df: DataFrame, salt: str, features: list[str] = config.ID_FEATURES) -> DataFrame:
    """Replace each identifier by its keyed-hash label; null stays null, '' is a value."""
    _check_salt(df.sparkSession, salt)
    df = resolve_aliases(df)
    return df.withColumns({f: hmac_label(f, F.col(f), salt) for f in features})


def hmac_map(df: DataFrame, salt: str, features: list[str] = config.ID_FEATURES) -> DataFrame:
    """Every distinct non-null identifier value with its keyed-hash label.

    The distinct runs on ``(feature, value)`` with a map-side partial
    aggregation, so a value repeated in a third of all rows is reduced before
    the shuffle.
    """
    _check_salt(df.sparkSession, salt)
    values = feature_values(df, features).filter(F.col("value").isNotNull()).distinct()
    label = None
    for f in features:
        this = hmac_label(f, F.col("value"), salt)
        label = F.when(F.col("feature") == f, this) if label is None else label.when(F.col("feature") == f, this)
    return values.withColumn("label", label)


def collision_report(pseudonym_map: DataFrame) -> DataFrame:
    """Per feature: distinct values, distinct labels, and whether they are equal.

    The map already has one row per (feature, value), so values are counted
    directly and labels through a two-level aggregation instead of an
    expanding count-distinct.
    """
    values = pseudonym_map.groupBy("feature").agg(F.count(F.lit(1)).alias("n_values"))
    labels = (pseudonym_map.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("feature").agg(F.count(F.lit(1)).alias("n_labels")))
    return values.join(labels, on="feature", how="full").select(
        "feature",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_labels", F.lit(0)).cast("bigint").alias("n_labels"),
    ).withColumn("ok", F.col("n_values") == F.col("n_labels"))


def assert_collision_free(report: DataFrame) -> None:
    """Abort when any feature has fewer labels than values, reporting both counts.

    The report has one row per identifier column.
    """
    bad = report.filter(~F.col("ok")).collect()
    if bad:
        detail = "; ".join(f"{r.feature}: {r.n_values} values, {r.n_labels} labels" for r in bad)
        raise ValueError(f"pseudonym labels collide: {detail}")


def apply_map(df: DataFrame, pseudonym_map: DataFrame,
              features: list[str] = config.ID_FEATURES) -> DataFrame:
    """Replace identifiers through a stored map by left equi-joins, one per feature.

    Null values and values missing from the map become null; a map row for a
    null value never matches. Each join is left to Spark's planner: the small
    user, name and environment maps are broadcast by their measured size,
    while the job-id map, which grows with the table, is shuffle-joined (with
    adaptive skew splitting for hot values).
    """
    out = resolve_aliases(df)
    for f in features:
        m = pseudonym_map.filter((F.col("feature") == f) & F.col("value").isNotNull()).select(
            F.col("value").alias(f"_v_{f}"), F.col("label").alias(f"_l_{f}")
        )
        out = out.join(m, out[f] == m[f"_v_{f}"], "left").withColumn(f, F.col(f"_l_{f}")).drop(
            f"_v_{f}", f"_l_{f}"
        )
    return out


def first_appearances(df: DataFrame, features: list[str] = config.ID_FEATURES) -> DataFrame:
    """Per (feature, value), the smallest (source_file, adt with nulls last, jid) holding it.

    Null and '' are values. The minimum is a map-side partial aggregation.
    """
    df = resolve_aliases(df)
    key = F.struct(
        F.col("source_file").alias("f"), F.col("adt").isNull().alias("n"),
        F.col("adt").alias("a"), F.col("jid").alias("j"),
    )
    rows = feature_values(df, features, extra={"_key": key})
    return rows.groupBy("feature", "value").agg(F.min("_key").alias("_first"))


def _numbered(first: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Label values ``<feature>_<offset + position - 1>`` in first-appearance order."""
    ranked = positions(
        first, order=[F.col("_first").asc(), F.col("value").asc_nulls_first()], by=["feature"]
    )
    if offsets is not None:
        ranked = ranked.join(F.broadcast(offsets), on="feature", how="left")
        base = F.coalesce(F.col("_m"), F.lit(0))
    else:
        base = F.lit(0)
    n = base + F.col("pos") - 1
    return ranked.select("feature", "value", F.concat(F.col("feature"), F.lit("_"), n.cast("string")).alias("label"))


def sequential_map(df: DataFrame, features: list[str] = config.ID_FEATURES) -> DataFrame:
    """Sequential labels for every identifier value, in order of first appearance."""
    return _numbered(first_appearances(df, features))


def new_sequential_labels(prior: DataFrame, df: DataFrame,
                          features: list[str] = config.ID_FEATURES) -> DataFrame:
    """Labels for the values of ``df`` that the stored map lacks, numbered after its rows.

    A value is new when the map has no row with that feature and value (null
    equals a stored null). New values of a feature are numbered from the
    feature's map size in order of first appearance.
    """
    first = first_appearances(df, features)
    new = first.alias("n").join(
        prior.select(F.col("feature").alias("_pf"), F.col("value").alias("_pv")),
        on=(F.col("n.feature") == F.col("_pf")) & F.col("n.value").eqNullSafe(F.col("_pv")),
        how="left_anti",
    )
    sizes = prior.groupBy("feature").agg(F.count(F.lit(1)).alias("_m"))
    return _numbered(new, sizes)


def extend_sequential_map(prior: DataFrame, df: DataFrame,
                          features: list[str] = config.ID_FEATURES) -> DataFrame:
    """The stored map plus labels for the values it lacks; rerunning adds nothing."""
    return prior.select("feature", "value", "label").unionByName(new_sequential_labels(prior, df, features))


def write_map(pseudonym_map: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a map apart from published data, one folder per feature."""
    pseudonym_map.write.mode(mode).partitionBy("feature").parquet(path)


def read_map(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("feature", "value", "label")
