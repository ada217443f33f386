"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each call processes the files added since the last call with the same output folder, in bounded
micro-batches, and returns the table. Reports can arrive months late and must still be included,
so no job sets a watermark.
"""
