"""Input and output: schemas, delimited exports, zones, version logs and scratch storage."""
