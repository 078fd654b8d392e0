"""Composite jobs built from the operators: bronze to silver, documents to bronze, corpus runs."""
