"""Composed batch plans: publish, workload reports, legacy monthly build, baselines."""
