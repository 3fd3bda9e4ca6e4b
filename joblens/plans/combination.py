"""Combine the published tables of separate runs that shared a salt."""

from __future__ import annotations

from pyspark.sql import DataFrame

from joblens import config
from joblens.operators import splits
from joblens.sources.monthly import write_sorted


def combine_releases(old: DataFrame, new: DataFrame, output_path: str, ratio: float = 0.8) -> str:
    """Write every row of ``new``, and of ``old`` those whose job ``new`` lacks; returns ``output_path``.

    With a shared salt a job keeps its label, so re-exported jobs meet by
    ``jid``. Repeated rows are kept. The train/test split is drawn anew over the
    whole, which is written in arrival order like any published table. Combining
    the result with ``new`` again gives the same table. At least one row is needed.
    """
    kept = old.join(new.select("jid").distinct(), "jid", "left_anti")
    together = splits.temporal_split(new.unionByName(kept), ratio)
    write_sorted(together.select(config.RELEASE_COLUMNS), output_path)
    return output_path
