"""Jobs: each takes a SparkSession and the folder of input tables and returns a
DataFrame plan. Nothing is collected; callers write or display the result."""
