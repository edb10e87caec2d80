"""Structured Streaming jobs over the review event stream.

Every job is checkpointed. Sinks are either Spark's file sink, whose
commit log makes output exactly-once, or a ``foreachBatch`` writer that
overwrites the table partition named by the micro-batch ID, so a replayed
micro-batch replaces its own earlier output instead of adding to it.
"""
