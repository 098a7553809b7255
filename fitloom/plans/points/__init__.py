"""Geometry and clustering jobs for 2D points."""
