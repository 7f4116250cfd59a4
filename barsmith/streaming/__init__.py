"""Structured Streaming jobs that keep tables current as loads and answers arrive.

Each job reads new files of a table as a stream and handles every
micro-batch in ``foreachBatch``: the batch is merged into the output tables,
which are written as versions numbered by the batch id. Spark's checkpoint
records which batches are done; a batch replayed after a failure finds its
version complete and writes nothing, so a restart neither loses nor repeats
rows. Running counts use Spark's streaming aggregation state instead.
"""
