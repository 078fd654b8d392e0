"""Sinks: bronze, silver (CSV and JSON), gold and issue datasets."""
