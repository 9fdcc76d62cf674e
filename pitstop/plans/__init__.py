"""Complete jobs: read the raw tables, compose operators, store and report."""
