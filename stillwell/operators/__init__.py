"""DataFrame-to-DataFrame operators, shared by batch jobs and by the micro-batches of streaming jobs."""
