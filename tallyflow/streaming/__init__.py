"""Structured Streaming jobs: sources, runners and the stream forms of the counting jobs.

Streams run with an ``availableNow`` trigger by default: they process everything present, checkpoint
their progress and state, and stop; starting them again on the same checkpoint resumes where they
left off. A processing-time trigger turns any of them into an endless job.
"""
