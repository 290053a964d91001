"""NumPy kernels for the models: time recursions, iterative fitting and preprocessing.

Spark builds, partitions and joins the series; a kernel processes one block of series at a time.
"""
