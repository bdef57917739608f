"""Streaming jobs that incrementally update tables as Parquet files arrive.

Orders, lines and tips can arrive months late, so no job sets a watermark or drops late data. All
jobs resume from their checkpoints on restart without losing or duplicating rows.
"""
