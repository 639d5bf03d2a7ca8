"""Entry points: each takes a Spark session and a folder of tables and returns the
job's result as a DataFrame. They wire the readers, operators and sinks."""
