"""Deterministic models for imputing missing feed values and forecasting.

Training rows are first aggregated by distinct feature combination, so models are fitted on
a small weighted table regardless of the feed's size.
"""
