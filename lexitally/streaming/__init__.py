"""Structured Streaming jobs: request scoring, incremental counts and file ingestion."""
from lexitally.streaming.requests_stream import (
    hourly_prediction_counts_stream,
    score_request_stream,
    score_requests_to,
    streaming_accuracy_daily,
)

__all__ = [
    "hourly_prediction_counts_stream",
    "score_request_stream",
    "score_requests_to",
    "streaming_accuracy_daily",
]
