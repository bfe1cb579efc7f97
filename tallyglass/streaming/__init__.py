"""Structured Streaming jobs that incrementally update a table as source files arrive.

No job uses a watermark, so late data is never dropped and each table converges to its batch
equivalent regardless of arrival order. Merges are versioned by micro-batch ID, so a restart
neither loses nor duplicates rows.
"""
