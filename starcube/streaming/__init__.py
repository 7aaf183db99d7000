"""Structured Streaming jobs over arriving extract lines and staged rows.

Every job keeps its progress (and its aggregation state, if any) in a
checkpoint folder, so a stopped job restarts where it stopped.  Sinks are
written per micro-batch into a folder named by the batch id and overwritten
when a batch is replayed, which makes the output exactly-once: a restart
never loses or doubles rows.
"""
