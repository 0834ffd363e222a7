"""Structured Streaming versions of the load, clean, enrich and audit stages.

Monthly trip files are read as they land, with each fleet's declared schema.
Every query checkpoints its progress (offsets, state and sink commits) so a
restart neither loses nor repeats rows. Sinks are either the file sink
(exactly-once through its commit log) or ``foreachBatch`` writers whose output
is keyed by batch id, so a re-run batch replaces its own output.
"""
