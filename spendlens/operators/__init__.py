"""DataFrame -> DataFrame jobs. Each module holds one family of jobs."""
