"""Jobs that build and maintain the bronze, silver and gold tables.

Job entry points take `(spark, data_dir)` and read their datasets from that directory. Jobs that
write tables also accept a target `warehouse`, which defaults to a temporary one.
"""
