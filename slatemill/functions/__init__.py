"""Small building blocks: SQL expression templates and the array helpers used inside tasks."""
