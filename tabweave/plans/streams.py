"""Streaming jobs (see ``tabweave.streaming.jobs``)."""

from tabweave.streaming.jobs import (score_arriving, streaming_column_stats, streaming_load_landed,
                                     streaming_readings_rollup, streaming_score_winner, streaming_scored_metrics)

__all__ = ["score_arriving", "streaming_column_stats", "streaming_load_landed", "streaming_readings_rollup",
           "streaming_score_winner", "streaming_scored_metrics"]
