"""Storage for job output: shared directories, committed tables and large text files."""
