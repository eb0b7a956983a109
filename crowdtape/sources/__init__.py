"""Data sources and storage: Parquet directories, dumps, price files, databases and the versioned store."""
