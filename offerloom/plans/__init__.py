"""Job definitions: functions of ``(spark, input_dir)`` that apply operators to the input tables.

Jobs that write output also take ``output_dir``; if omitted, they write to a new directory
under ``spark.checkpoint.dir``. Configurable jobs also take ``settings``.
"""
