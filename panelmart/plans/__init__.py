"""Composed jobs: each function reads input tables and returns one result DataFrame."""
