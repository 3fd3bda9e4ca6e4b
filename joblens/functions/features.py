"""Derived job features as column expressions.

Roofline measures follow the machine's definitions: achieved flop rate from the
fixed and scalable floating-point counters, memory bandwidth from the read and
write counters (cache lines of 256 bytes per 12 counts), and operational
intensity as their ratio, all over the busy time ``elp - idle_time_ave``.
Divisions keep IEEE infinities and NaNs (see :func:`ieee_divide`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from joblens import config
from joblens.functions.numbers import ieee_divide, truncate_to_long


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def busy_seconds(elp: Column | str = "elp", idle: Column | str = "idle_time_ave") -> Column:
    return _col(elp) - _col(idle)


def flops(elp: Column | str = "elp") -> Column:
    """Achieved flop rate: ``(perf2 + perf3 * 4) / (elp - idle_time_ave)``."""
    return ieee_divide(F.col("perf2") + F.col("perf3") * 4, busy_seconds(elp))


def mbwidth(elp: Column | str = "elp") -> Column:
    """Memory bandwidth in bytes/s: ``(((perf4 + perf5) / 12) * 256) / busy``."""
    return ieee_divide(((F.col("perf4") + F.col("perf5")) / 12) * 256, busy_seconds(elp))


def opint(flops_col: Column | str = "flops", mbwidth_col: Column | str = "mbwidth") -> Column:
    """Operational intensity, flop per byte. The shared denominator is not
    cancelled, so inf/inf stays NaN as in the published data."""
    return ieee_divide(_col(flops_col), _col(mbwidth_col))


def pclass(opint_col: Column | str = "opint", ridge: float = config.RIDGE_POINT) -> Column:
    """``compute-bound`` at or above the ridge point (NaN included), else ``memory-bound``."""
    x = _col(opint_col)
    return F.when((x >= F.lit(ridge)) | F.isnan(x), F.lit("compute-bound")).otherwise(
        F.lit("memory-bound")
    )


def exit_state(ec: Column | str = "ec") -> Column:
    """``completed`` when the exit code is 0, else ``failed``."""
    return F.when(_col(ec) == 0, F.lit("completed")).otherwise(F.lit("failed"))


def embed_text(*parts: Column | str) -> Column:
    """Comma-join of the non-null, non-empty parts, in order; ``''`` if none.

    Parts are copied exactly: no trimming or case folding, commas kept.
    """
    parts = parts or tuple(config.EMBED_SOURCE)
    return F.concat_ws(",", *[F.nullif(_col(p), F.lit("")) for p in parts])


def month_key(adt: Column | str = "adt") -> Column:
    """``YY_MM`` month key: characters 3-7 of the arrival time, first ``-`` made ``_``.

    ``2022-07-14 10:00:00`` gives ``22_07``; other text is cut the same way
    without validation, null stays null.
    """
    part = F.substring(_col(adt), 3, 5)
    dash = F.instr(part, "-")
    return F.when(
        dash > 0,
        F.concat(F.substring(part, F.lit(1), dash - 1), F.lit("_"), F.substring(part, dash + 1, F.lit(5))),
    ).otherwise(part)


def duration_minutes(duration: Column | str = "duration") -> Column:
    """Whole minutes, truncated toward zero (119 s -> 1, -30 s -> 0)."""
    return truncate_to_long(_col(duration) / 60)


def node_bucket(nnuma: Column | str = "nnuma", buckets=config.NODE_BUCKETS) -> Column:
    """Label of the half-open node-count range holding ``nnuma``; null outside all."""
    n = _col(nnuma)
    expr = None
    for label, lo, hi in buckets:
        cond = (n >= lo) & (n < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def per_node(power: Column | str, nnuma: Column | str = "nnuma") -> Column:
    """Power per allocated node in IEEE doubles (nnuma = 0 gives inf or NaN)."""
    return ieee_divide(_col(power), _col(nnuma).cast("double"))


def in_power_band(nnuma: Column | str = "nnuma", band=config.POWER_BAND,
                  series=config.POWER_SERIES) -> Column:
    """True when min, avg and max power per node all lie strictly inside the band.

    Never true for ``nnuma = 0`` or NaN powers; exactly 10 or 300 W fails.
    """
    lo, hi = band
    n = _col(nnuma).cast("double")
    cond = F.lit(True)
    for source in series.values():
        p = F.try_divide(F.col(source), n)
        cond = cond & ~F.isnan(p) & (p > lo) & (p < hi)
    return F.coalesce(cond, F.lit(False))
