"""Exploratory analysis: catalogue profiling and correlates of popularity."""
