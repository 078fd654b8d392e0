"""Sources: the file listing, decoded PDF table pieces, workbook packages and stored bronze."""
