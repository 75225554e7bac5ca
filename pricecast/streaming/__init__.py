"""Structured Streaming jobs that update tables as new files arrive.

The jobs use no watermarks, because corrections must be applied however late they arrive. Instead
they keep the row with the highest download, load or run ID for each key, so results are unaffected
by arrival order or replayed micro-batches.
"""

from pricecast.streaming.runner import StreamOptions

__all__ = ["StreamOptions"]
