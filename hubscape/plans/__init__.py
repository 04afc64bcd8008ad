"""Job definitions. Functions whose first arguments are ``(spark, data_dir)`` read input tables and return a result.

Jobs that also write output take ``output_dir``. The other functions transform DataFrames and can be reused in
custom jobs. The ``sql`` directory contains plain SQL equivalents where possible.
"""
