"""Tables that are updated incrementally from batches of raw rows instead of being rebuilt.

Each one implements ``IncrementalTable``. Update cost scales with the batch and the partitions it affects, not with
the full history. The same classes handle scheduled batches and streaming micro-batches.
"""
