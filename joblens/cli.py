"""Command line for cluster runs: ``spark-submit joblens/cli.py <command> ...``.

Commands:

* ``publish INPUT OUTPUT (--model-dir DIR | --encoder MODULE:NAME) [--ratio 0.8]
  [--format csv|parquet]``: clean, pseudonymize, split, embed and write the
  published job table. Texts are encoded by the exported model in ``DIR``, or by
  what ``NAME`` in ``MODULE`` returns when called on a worker. The salt is read from the session setting ``spark.joblens.secret.salt`` (pass it with
  ``--conf`` from a secret store); it is never printed.
* ``report RELEASE OUTPUT``: every workload report, written in one job.
* ``baselines RELEASE OUTPUT [--approximate]``: nearest-neighbour baseline scores,
  by the exact search or by the one that visits nearby buckets only.
"""

from __future__ import annotations

import argparse
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="joblens")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish")
    pub.add_argument("input")
    pub.add_argument("output")
    encoder = pub.add_mutually_exclusive_group(required=True)
    encoder.add_argument("--model-dir")
    encoder.add_argument("--encoder")
    pub.add_argument("--ratio", type=float, default=0.8)
    pub.add_argument("--format", choices=["csv", "parquet"])
    rep = sub.add_parser("report")
    rep.add_argument("release")
    rep.add_argument("output")
    base = sub.add_parser("baselines")
    base.add_argument("release")
    base.add_argument("output")
    base.add_argument("--approximate", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"joblens-{args.command}").getOrCreate()
    if args.command == "publish":
        if not 0 < args.ratio < 1:
            parser.error("--ratio must lie strictly between 0 and 1")
        from joblens.jobs.pseudonyms import session_salt
        from joblens.operators.embeddings import OnnxSentenceEncoder
        from joblens.plans.publish import publish
        from joblens.sources.tables import scan_dump

        raw = scan_dump(spark, args.input, args.format)
        factory = partial(OnnxSentenceEncoder, args.model_dir) if args.model_dir else resolve_name(args.encoder)
        publish(raw, args.output, session_salt(spark), factory, ratio=args.ratio)
    elif args.command == "report":
        from joblens.plans.workload import workload_reports, write_reports

        write_reports(workload_reports(spark.read.parquet(args.release)), args.output)
    else:
        from joblens.plans.baselines import baseline_experiments

        scores = baseline_experiments(spark.read.parquet(args.release), approximate=args.approximate)
        scores.write.parquet(args.output)


if __name__ == "__main__":
    main()
