"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the available input and returns its table; rerun it with the same ``output_dir``
to resume from its checkpoint. With an ``interval`` such as "1 minute" it keeps running instead.

Lines can be redelivered days later and invoices can be booked weeks late, yet each must be counted
exactly once. The jobs therefore use no watermark and retain state indefinitely, on disk in RocksDB.
"""
