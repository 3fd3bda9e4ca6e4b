"""joblens: turn raw supercomputer job logs into analysis-ready tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column``
builders, composed into batch plans (publish a cleaned, pseudonymized,
feature-enriched job table; compute workload reports; score nearest-neighbour
baselines) and Structured Streaming jobs over monthly dump files.
"""

__version__ = "0.1.0"
