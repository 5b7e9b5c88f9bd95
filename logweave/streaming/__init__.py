"""Structured Streaming jobs over arriving collector files.

Every job reads raw line files as a stream (see :func:`line_stream`), keeps
its progress and state in a checkpoint folder, and writes to sinks whose
writes are idempotent per micro-batch, so a stop at any point and a restart
neither lose nor duplicate output.

Micro-batches may hold several collector loads (``received_at`` values).  Jobs
whose result depends on arrival order treat each load inside a micro-batch as
its own logical batch, so the result does not depend on how loads are grouped
into micro-batches.
"""
