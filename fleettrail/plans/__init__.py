"""Batch jobs that read sources, apply operators, write to targets and report the results."""
