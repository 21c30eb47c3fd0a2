"""Job output storage: Parquet directories on shared storage, registered in the Spark catalog."""
