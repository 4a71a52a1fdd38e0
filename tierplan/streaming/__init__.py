"""Incremental jobs on Structured Streaming: cleaning as release rows arrive, running regional
totals, and one current provider table. All record their progress in a checkpoint folder, so a
restart after a stop neither loses nor repeats rows."""
