"""DataFrame-to-DataFrame building blocks of the complaint jobs."""
