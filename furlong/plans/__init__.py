"""Named jobs over a folder of tables, and end-to-end workflows."""
