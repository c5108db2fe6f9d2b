"""Structured Streaming jobs that update tables incrementally as files arrive.

Backfills arrive up to a year late and must still be processed, so these jobs use no watermarks. To
keep memory bounded, Spark's state store holds only state that grows with the number of locations
or with elapsed time. State that grows with the number of readings is stored in tables, where each
micro-batch reads only the affected dates and appends only changed rows. All writes are idempotent,
so a restart neither loses nor duplicates rows.
"""
