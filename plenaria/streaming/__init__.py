"""Structured Streaming jobs that incrementally update stored tables from transcripts and events.

Each job stores its checkpoint next to its table in ``output_dir``. When restarted with the same
directory, it resumes from the checkpoint with exactly-once semantics. With a trigger interval
``every``, such as "1 minute", it runs until stopped; otherwise it processes the available data
and terminates.
"""
