"""Experiments that select features and tune, fit, score and save models across stations, horizons and methods."""
