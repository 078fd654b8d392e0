"""DataFrame -> DataFrame operators. Every group, join and window is keyed by the document."""
