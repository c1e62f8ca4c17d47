"""Models and reports: functions from DataFrames to a DataFrame, no I/O."""
