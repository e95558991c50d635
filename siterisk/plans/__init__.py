"""Jobs: each query function takes a SparkSession and the folder holding the tables."""
