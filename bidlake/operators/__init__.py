"""Reusable DataFrame operators for building jobs. All tolerate heavy key skew."""
