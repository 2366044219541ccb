"""Structured Streaming jobs over arriving demands and scoring runs.

Each job reads its table as a file stream, keeps its progress in a
checkpoint under the shared checkpoint folder, and writes through
``foreachBatch`` with idempotent steps (keyed upserts or anti-joined
appends), so a stopped job restarts from its saved position without loss or
double counting.
"""
