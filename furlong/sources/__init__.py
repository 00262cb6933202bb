"""Table readers, delivery-file parsing, model packages and CSV reports."""
