"""Readers that turn raw tables into typed relations (edges, ratings, task events, run documents)."""
