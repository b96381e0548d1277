"""Feed schemas, landing tables and JSON-lines landing files."""
