"""Turn place searches over a hexagonal grid into ranked sales leads using Apache Spark."""
