"""Popularity models: individual learners, end-to-end studies, error reports and release scoring."""
