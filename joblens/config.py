"""Column lists and constants of the job-log data model.

Operators take these as default arguments, so a caller with a different dump
layout passes its own lists instead of editing this module.
"""

from __future__ import annotations

# Raw dumps carry some columns under a "cr_" prefix; the published table uses
# the plain names. Prefixed name -> published name.
RAW_ALIASES = {
    "cr_jobenv_req": "jobenv_req",
    "cr_freq_req": "freq_req",
    "cr_freq_alloc": "freq_alloc",
}

# Known junk columns of raw dumps, dropped before anything else.
JUNK_COLUMNS = ["ermsg", "fjprofiler"]

# Identifier columns that are pseudonymized (published names).
ID_FEATURES = ["jid", "usr", "jnam", "jobenv_req"]

# Measured quantities: a row is dropped when any of them does not parse.
FLOAT_COLUMNS = [
    "perf1", "perf2", "perf3", "perf4", "perf5", "perf6",
    "elpl", "elp", "idle_time_ave", "econ",
    "avgpcon", "minpcon", "maxpcon", "mmszu", "mszl",
]

# Integer fields (published names): a row is dropped when any does not parse.
INT_COLUMNS = [
    "cnumr", "cnumat", "cnumut", "nnumr", "nnuma", "nnumu",
    "freq_req", "freq_alloc", "ec", "pri", "msza",
]

# CPU-time fields: unparseable values become null, the row stays.
SOFT_FLOAT_COLUMNS = ["uctmut", "sctmut", "usctmut"]

# Datetimes that must be present and not the 1970 epoch placeholder.
CHECKED_DATE_COLUMNS = ["adt", "sdt", "edt"]

# Roofline ridge point of the machine: peak flop rate over memory bandwidth.
RIDGE_POINT = 537000000 / 163000000

# Text that is embedded for a job: these identifiers joined by commas.
EMBED_SOURCE = ["usr", "jnam", "jobenv_req"]
EMBED_DIM = 384

# Raw columns every dump must provide (published names), in required order.
REQUIRED_COLUMNS = [
    "jid", "usr", "jnam", "cnumr", "cnumat", "cnumut", "nnumr",
    "adt", "qdt", "schedsdt", "deldt", "ec", "elpl", "sdt", "edt",
    "nnuma", "idle_time_ave", "nnumu",
    "perf1", "perf2", "perf3", "perf4", "perf5", "perf6",
    "mszl", "pri", "econ", "avgpcon", "minpcon", "maxpcon",
    "msza", "mmszu", "uctmut", "sctmut", "usctmut",
    "jobenv_req", "freq_req", "freq_alloc", "elp",
]

# The published job table: 46 columns in this order, with Spark DDL types.
RELEASE_SCHEMA_DDL = (
    "jid STRING, usr STRING, jnam STRING, cnumr BIGINT, cnumat BIGINT, cnumut BIGINT, "
    "nnumr BIGINT, adt STRING, qdt STRING, schedsdt STRING, deldt STRING, ec BIGINT, "
    "elpl DOUBLE, sdt STRING, edt STRING, nnuma BIGINT, idle_time_ave DOUBLE, nnumu BIGINT, "
    "perf1 DOUBLE, perf2 DOUBLE, perf3 DOUBLE, perf4 DOUBLE, perf5 DOUBLE, perf6 DOUBLE, "
    "mszl DOUBLE, pri BIGINT, econ DOUBLE, avgpcon DOUBLE, minpcon DOUBLE, maxpcon DOUBLE, "
    "msza BIGINT, mmszu DOUBLE, uctmut DOUBLE, sctmut DOUBLE, usctmut DOUBLE, "
    "jobenv_req STRING, freq_req BIGINT, freq_alloc BIGINT, "
    "flops DOUBLE, mbwidth DOUBLE, opint DOUBLE, pclass STRING, "
    "embedding ARRAY<FLOAT>, exit_state STRING, duration DOUBLE, split STRING"
)
RELEASE_COLUMNS = [part.strip().split(" ")[0] for part in RELEASE_SCHEMA_DDL.split(", ")]

# Columns of the published table that may hold nulls.
RELEASE_NULLABLE = [
    "usr", "jnam", "jobenv_req", "qdt", "schedsdt", "deldt",
    "uctmut", "sctmut", "usctmut",
]

# Cleaned job table: required raw columns, typed (elp still under its raw name).
CLEAN_COLUMNS = [
    "jid", "usr", "jnam", "cnumr", "cnumat", "cnumut", "nnumr",
    "adt", "qdt", "schedsdt", "deldt", "ec", "elpl", "sdt", "edt",
    "nnuma", "idle_time_ave", "nnumu",
    "perf1", "perf2", "perf3", "perf4", "perf5", "perf6",
    "mszl", "pri", "econ", "avgpcon", "minpcon", "maxpcon",
    "msza", "mmszu", "uctmut", "sctmut", "usctmut",
    "jobenv_req", "freq_req", "freq_alloc", "elp",
]

# Power band of the workload reports: per-node power strictly inside (lo, hi) W.
POWER_BAND = (10.0, 300.0)
POWER_SERIES = {"nminpcon": "minpcon", "navgpcon": "avgpcon", "nmaxpcon": "maxpcon"}

# Node-count ranges of the reports: (label, lower bound inclusive, upper bound
# exclusive). The labels are kept as published although the first range starts
# at 0 and the last ends at 200,000.
NODE_BUCKETS = [
    ("[1, 10)", 0, 10),
    ("[10, 100)", 10, 100),
    ("[100, 1K)", 100, 1000),
    ("[1k, 10K)", 1000, 10000),
    ("[10K, 100K)", 10000, 100000),
    ("[100K, 1M)", 100000, 200000),
]

# Months held out as the test set of the prediction baselines (YY_MM keys).
HOLDOUT_MONTHS = [
    "23_06", "23_07", "23_08", "23_09", "23_10", "23_11", "23_12",
    "24_01", "24_02", "24_03", "24_04",
]

# Histogram bins of the duration reports and the exit codes shown per month.
HIST_BINS = 50
TOP_EXIT_CODES = 9

# Sorted Parquet output: rows per row group.
ROW_GROUP_ROWS = 64000
