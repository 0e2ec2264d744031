"""Incremental processing of the shortage feed (Structured Streaming and daily merges)."""

from quarry.streaming.shortage_latest import (latest_per_presentation, prepare_updates,
                                               stream_latest, upsert_days)

__all__ = ["latest_per_presentation", "prepare_updates", "stream_latest", "upsert_days"]
