"""Business jobs over the loyalty and delivery feeds.

Each module holds DataFrame -> DataFrame functions (composable, take their
inputs as arguments) and ``run_*`` jobs of ``(spark, folder)`` that read the
feeds from a folder, call the function and, where the job stages its result,
write it as a table.
"""
