"""Structured Streaming versions of the continuous jobs.

Every job keeps its progress in a checkpoint folder under the shared
workspace and writes through an idempotent sink, so a restart resumes where
it stopped and a replayed micro-batch changes nothing:

* decoding is stateless and goes to a file sink, which commits each batch
  exactly once;
* last-write-wins state (job status, feed counters) is a streaming
  aggregate of a maximum or a count, independent of arrival order;
* results that late or corrected events revise (published tables, trailing
  averages, bars, enriched quotes) are maintained with ``foreachBatch``:
  each batch is upserted into date-partitioned tables and only the dates it
  touches are recomputed and replaced.
"""
