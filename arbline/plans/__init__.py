"""Daily batch jobs and one callable per named query."""
