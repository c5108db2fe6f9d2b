"""Spatial weather analysis: stores, neighbours, grid cells and rain systems."""
