"""Pseudonymization jobs over the raw dump and a stored map.

Keyed-hash jobs take the salt as an argument or from the session setting
``spark.joblens.secret.salt``; it is never logged and never a default of the library.
The setting's name contains ``secret`` so that Spark's default
``spark.redaction.regex`` hides its value in the environment page and event logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joblens.operators import leaks
from joblens.operators import pseudonyms as ps
from joblens.session import work_path
from joblens.sources.tables import load_table

SALT_CONF = "spark.joblens.secret.salt"


def session_salt(spark: SparkSession, salt: str | None = None) -> str:
    """The salt given, else the session's ``spark.joblens.secret.salt``; fails when neither is set."""
    salt = salt if salt is not None else spark.conf.get(SALT_CONF, None)
    if not salt:
        raise ValueError(f"a non-empty salt is required (argument or {SALT_CONF})")
    return salt


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "job_dump")


def hmac_pseudonyms(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Dump identifiers replaced by keyed-hash labels."""
    out = ps.hmac_pseudonymize(_dump(spark, tables_dir), session_salt(spark, salt))
    return out.select("jid", "usr", "jnam", "jobenv_req")


def pseudonym_map(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Distinct identifier values with their keyed-hash labels, written one folder per feature."""
    m = ps.hmac_map(_dump(spark, tables_dir), session_salt(spark, salt))
    path = work_path(spark, "pseudonym_map")
    ps.write_map(m, path)
    return ps.read_map(spark, path)


def collision_check(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Distinct values and labels per identifier column, and whether they agree."""
    m = ps.hmac_map(_dump(spark, tables_dir), session_salt(spark, salt))
    return ps.collision_report(m)


def apply_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump identifiers replaced through the stored map of an earlier run."""
    prior = load_table(spark, tables_dir, "prior_map")
    out = ps.apply_map(_dump(spark, tables_dir), prior)
    return out.select("source_file", "jid", "usr", "jnam", "jobenv_req")


def sequential_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-appearance sequential labels of every identifier value, written apart."""
    m = ps.sequential_map(_dump(spark, tables_dir))
    path = work_path(spark, "sequential_map")
    ps.write_map(m, path)
    return ps.read_map(spark, path)


def incremental_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sequential map continued with the dump's new values, written apart."""
    prior = load_table(spark, tables_dir, "prior_map")
    m = ps.extend_sequential_map(prior, _dump(spark, tables_dir))
    path = work_path(spark, "incremental_map")
    ps.write_map(m, path)
    return ps.read_map(spark, path)


def leaked_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original identifiers of the dump found in each text column of the tables meant for others."""
    tables = {name: load_table(spark, tables_dir, name) for name in ("job_release", "prior_map")}
    return leaks.identifier_hits(leaks.originals(_dump(spark, tables_dir)), tables)
