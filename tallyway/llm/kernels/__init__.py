"""Task-local kernels that process bounded batches. The operators partition the data and combine the results."""
