"""Jobs that read and write files: reports, merges and their runner."""
