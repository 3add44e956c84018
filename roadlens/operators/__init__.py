"""DataFrame operators: each takes and returns DataFrames, composable with
``DataFrame.transform``.  Grouped operators accept extra grouping keys so one
call serves every segment or scenario."""
