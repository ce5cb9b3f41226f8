"""Streaming jobs: Structured Streaming sources merged into stored tables.

Every job reads its feed with ``readStream``, removes repeated rows with a
watermark-bounded ``dropDuplicatesWithinWatermark`` where the feed has an
arrival time, and merges each micro-batch into a stored table in
``foreachBatch``. A merge writes the table's next version named after the
batch id, and a batch whose version already exists is skipped, so a batch
replayed after a failure changes nothing and a restart resumes from the
checkpoint without losing or double-counting rows.
"""
