"""Pitch-tracking analytics on Spark: cleaning, pitcher reports, chart datasets and feed quality."""
