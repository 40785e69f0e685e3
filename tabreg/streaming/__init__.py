"""Structured Streaming jobs: upsert of the sale feed, file ingest, running profile, listing scoring.

Every job records its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks write each micro-batch to a folder named by
its batch id, replacing it if the batch is replayed after a failure, which
makes the writes idempotent: no row is lost or written twice.
"""
