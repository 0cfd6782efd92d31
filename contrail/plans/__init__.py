"""Runnable queries and batch jobs over a data folder."""
