"""Text preprocessing for LLM training: filtering, near-duplicate removal, source mixing, token counting and packing.

Operators take and return DataFrames, and read only the columns named in their docstrings. Operators that pass other
columns through overwrite any input column with the same name as an output column, and leave the rest unchanged.
Nothing else in starmart depends on this package.
"""
