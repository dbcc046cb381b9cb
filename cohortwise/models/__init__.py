"""Models that transform typed change records into data marts. Each is a function from DataFrames to a DataFrame."""
