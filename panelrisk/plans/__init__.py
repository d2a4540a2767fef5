"""Jobs: each takes a SparkSession and the folder holding the input tables and
returns a DataFrame. They bind the operators to the statement, label and
submission tables."""
