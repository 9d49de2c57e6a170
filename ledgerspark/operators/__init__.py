"""DataFrame-to-DataFrame building blocks of the finance model."""
