"""Regression tree ensembles, and tools to combine and evaluate them.

Split finding always uses all of a tree's training rows. Training uses MLlib, except for forests
too large to fit in a single process.
"""
