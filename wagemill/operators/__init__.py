"""Table operators that take and return DataFrames. They write no data other than checkpoints."""
