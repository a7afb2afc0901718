"""Graph and table operators that take and return DataFrames and write only scratch data."""
