"""Readers for the leg and passenger tables and for landed CSV files."""
