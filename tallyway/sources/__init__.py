"""Readers and writers for Parquet inputs, text directories, catalog tables, JDBC and temporary storage."""
