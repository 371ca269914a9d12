"""Structured Streaming jobs that update tables as submissions arrive.

Reports can be revised weeks later, so no job uses a watermark that could drop late data. Spark's
state store holds only state bounded by the number of dates or locations; anything that grows with
submission volume is stored in tables. Each module defines jobs that accept any streaming
DataFrame, and one ``stream_*`` function per job that replays a landing table through it.
"""
