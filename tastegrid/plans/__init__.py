"""Multi-step batch jobs that write their results to an output folder.

Every job publishes through ``tastegrid.sources.outputs.VersionedOutput``: a rerun adds a new
version that supersedes the previous one, and an interrupted run never exposes partial output.
"""
