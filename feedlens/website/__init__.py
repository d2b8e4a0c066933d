"""Static site generation: records, HTML and JSON rendering, and the jobs that write the output."""
