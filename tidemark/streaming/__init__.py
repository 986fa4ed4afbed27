"""Structured Streaming jobs that keep published tables up to date.

Records may arrive out of order and arbitrarily late, and none may be dropped, so a watermark could
never evict entries from Spark's state store. These jobs instead keep their state in the tables they
publish. Each micro-batch appends only its changes, which are merged on read and compacted by the
table store.
"""
