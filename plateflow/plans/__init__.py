"""Jobs that read a folder of raw exports and run operators, plus the SQL views and dashboard refresh."""
