"""Structured Streaming jobs: incremental degrees, path counts, hub alerts, ingestion and task metrics.

Every job checkpoints its source offsets and state below a checkpoint folder
and writes its outputs per micro-batch into folders named by batch id,
overwriting a batch that is replayed after a failure. A stop and restart
therefore neither loses nor double counts a row.
"""
