"""Ranking, clustering and prediction models built on listening data."""
