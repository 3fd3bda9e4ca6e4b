"""Daily load, user histories, failure risk and latest records: against reference SQL, brute force and exact solutions."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from joblens.jobs import cleaning, pseudonyms, reference_sql, usage
from joblens.operators import history, occupancy, records, risk
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir

JOBS = {"one_record_per_job": cleaning, "leaked_identifiers": pseudonyms, "user_history_features": usage, "machine_load_daily": usage}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, tables):
    folder = data_dir(tables)
    assert_same_rows(spark_rows(getattr(JOBS[name], name)(spark, folder)), duck_rows(duck(folder), reference_sql(name)))


def _time(minute):
    return f"2023-01-{1 + minute // 1440:02d} {minute // 60 % 24:02d}:{minute % 60:02d}:00"


def test_histories_with_ties_and_a_busy_user(spark):
    pick = random.Random(3)
    rows = []
    for i in range(900):
        start = pick.randrange(0, 3000, 7)
        end = start + pick.choice([0, 0, 7, 70, 1500, -14])
        rows.append((f"j{i % 880}", "busy" if i % 3 else pick.choice(["a", "b", None]), _time(start), _time(max(0, end)),
                     pick.choice(["failed", "completed"]), float(pick.randrange(100))))
    rows += [("n1", "busy", None, _time(5), "failed", 1.0), ("n2", "busy", _time(9), None, "failed", 2.0)]
    got = history.user_history(spark.createDataFrame(
        rows, "jid string, usr string, adt string, edt string, exit_state string, duration double")).collect()

    def expected(jid, usr, adt, *_):
        same = [r for r in rows if usr is not None and r[1] == usr and adt is not None]
        ended = [r for r in same if r[3] is not None and r[3] < adt]
        last = [r[4] for r in ended if r[3] == max(e[3] for e in ended)]
        return (jid, usr, adt, len(ended), sum(r[4] == "failed" for r in ended),
                sum(r[5] for r in ended) / len(ended) if ended else None,
                None if not ended else "failed" if "failed" in last else "completed",
                sum(r[2] is not None and r[3] is not None and r[2] < adt <= r[3] for r in same))

    columns = ["jid", "usr", "adt", "n_ended", "n_failed", "mean_duration", "last_exit_state", "n_open"]
    assert_same_rows((columns, [tuple(r) for r in got]), (columns, [expected(*r) for r in rows]))


def test_load_equals_a_count_per_second(spark):
    pick = random.Random(5)

    def text(second):
        return f"1999-12-{30 + second // 86400:02d} " if second < 2 * 86400 else f"2000-01-{second // 86400 - 1:02d} "

    def clock(second):
        return text(second) + f"{second // 3600 % 24:02d}:{second // 60 % 60:02d}:{second % 60:02d}"

    spans = [(pick.choice([0, 86400, 90000, pick.randrange(6 * 86400)]), pick.choice([0, 1, 3600, 86400, 3 * 86400]), pick.randint(0, 9),
              pick.choice(["failed", "completed", None])) for _ in range(60)] + [(8 * 86400, 3 * 86400, 5, "failed")]
    used, bad, jobs = np.zeros(14 * 86400, int), np.zeros(14 * 86400, int), np.zeros(14, int)
    for start, length, nodes, state in spans:
        if length and nodes:
            used[start:start + length] += nodes
            bad[start:start + length] += nodes * (state == "failed")
            jobs[start // 86400:(start + length - 1) // 86400 + 1] += 1
    want = [(text(d * 86400).strip(), jobs[d], used[d * 86400:][:86400].sum(), bad[d * 86400:][:86400].sum(), used[d * 86400:][:86400].max())
            for d in range(14) if jobs[d]]
    rows = [(clock(s), clock(s + n), w, state) for s, n, w, state in spans]
    rows += [("1999-13-01 00:00:00", clock(5), 1, "failed"), (clock(0), "2000-01-01", 1, "failed"), (None, clock(1), 1, None), (clock(1), clock(9), None, None)]
    load = occupancy.daily_load(spark.createDataFrame(rows, "sdt string, edt string, nnuma bigint, exit_state string"))
    assert sorted(tuple(r) for r in load.collect()) == [tuple(map(lambda v: v if isinstance(v, str) else int(v), r)) for r in want]
    assert occupancy.daily_load(spark.createDataFrame([], "sdt string, edt string, nnuma bigint, exit_state string")).count() == 0


def test_reloaded_files_change_only_the_count_of_records(spark):
    dump = spark.read.parquet(f"{data_dir('odd')}/job_dump.parquet")
    once = {r.jid: r for r in records.latest_records(dump).collect()}
    again = {r.jid: r for r in records.latest_records(dump.union(dump).repartition(5)).collect()}
    assert once.keys() == again.keys()
    for jid, row in once.items():
        assert again[jid][:-2] == row[:-2] and again[jid].n_versions == row.n_versions and again[jid].n_records == 2 * row.n_records


def _exact_risk(rows, train):
    """Newton's method on the same loss."""
    x = np.array([[*r["embedding"], math.log1p(r["nnumr"]), math.log1p(r["elpl"]), 1.0] for r in rows])
    y = np.array([r["exit_state"] == "failed" for r in rows], float)
    w, penalty = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[train] @ w))
        step = np.linalg.solve((x[train].T * (p * (1 - p))) @ x[train] + np.diag(penalty), x[train].T @ (p - y[train]) + penalty * w)
        w -= step
    return 1 / (1 + np.exp(-x @ w))


def test_failure_risk_is_the_exact_minimiser(spark):
    rows = pq.read_table(f"{data_dir('sf0.01')}/job_release.parquet").to_pylist()
    test = np.array(["2023-06" <= r["adt"][:7] <= "2024-04" for r in rows])
    exact = _exact_risk(rows, ~test)
    got = sorted((r.jid, r.failure_risk) for r in usage.failure_risk(spark, data_dir("sf0.01")).collect())
    want = sorted((r["jid"], p) for r, p, t in zip(rows, exact, test, strict=True) if t)
    assert [j for j, _ in got] == [j for j, _ in want]
    assert [p for _, p in got] == pytest.approx([p for _, p in want], rel=1e-4)


def test_failure_risk_of_odd_tables(spark):
    jobs = spark.createDataFrame(
        [("a", [0.5, 1.0], 1, 60.0, "failed"), ("b", [0.1, 0.0], -1, 60.0, "completed"), ("c", [0.1, 0.0], 1, math.inf, "completed"),
         ("d", None, 1, 1.0, "completed"), ("e", [0.2, 0.3], 4, math.nan, "failed"), ("f", [0.2, 0.3], None, 1.0, "failed")],
        "jid string, embedding array<float>, nnumr bigint, elpl double, exit_state string")
    model = risk.fit_failure_model(jobs)
    assert [(r.jid, r.failure_risk) for r in risk.failure_risk(model, jobs).collect()] == [("a", 1.0)]
    completed = jobs.withColumn("exit_state", risk.F.lit("completed"))
    assert risk.failure_risk(risk.fit_failure_model(completed), jobs).first().failure_risk == 0.0
    assert risk.fit_failure_model(jobs.limit(0)) is None
