"""Reading tables and landed files, and publishing written tables."""
