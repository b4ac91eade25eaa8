"""Structured Streaming and incremental jobs over the job tables.

Every job here keeps its progress on shared storage, so it can stop at any
point (a lost executor, a killed driver) and resume without losing or
repeating input: streams use Spark checkpoints, and incremental batch jobs
commit each run with a marker written after its data.
"""
