"""Feedworks builds audited warehouse tables and partner extracts from delivered files using Spark."""

__version__ = "0.1.0"
