"""DataFrame-to-DataFrame building blocks of the rental-income jobs."""
