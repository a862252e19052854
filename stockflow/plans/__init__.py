"""Job definitions that combine sources, operators and sinks.

Functions with the signature ``(spark, data_dir, ...)`` run a job on the landed tables in ``data_dir``
and return its result. Jobs that write data take an ``output`` folder, which defaults to a new folder
on shared storage. The package also provides entry points that take each input explicitly, as a
DataFrame or a folder of files.
"""
