"""Structured Streaming jobs. Each reads one input table as a file stream.

A job processes all available data and returns its result table. When restarted with the same
``output``, it resumes from its checkpoint. With ``keep_running``, it waits for new files instead
of returning. No job sets a watermark, so late data is never dropped.
"""
