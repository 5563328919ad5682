"""Text corpus preprocessing for language model training.

The operators take DataFrames with the columns listed in their docstrings, ignore all other columns, and
write intermediate results to the directory set by ``spark.checkpoint.dir``. Nothing else in the
library depends on this subpackage.
"""
