"""End-to-end batch jobs, from input paths to stored outputs."""
