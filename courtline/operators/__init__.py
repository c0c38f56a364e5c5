"""DataFrame -> DataFrame building blocks of the batch and live jobs."""
