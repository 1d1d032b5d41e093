"""NumPy kernels that run inside Spark tasks on bounded-size chunks of data."""
