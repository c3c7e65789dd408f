"""Structured Streaming jobs that consume files from the landing directory.

Each is a :class:`~sensorhouse.streaming.base.FeedStream`, which can run continuously or process the backlog
and stop. The ``stream_*`` functions replay a data directory's feed through a job and return its result.
"""
