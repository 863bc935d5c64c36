"""Table-building jobs, the pipeline, reports and checks composed from the operators."""
