"""Data lake maintenance: backfills, replays, merges, compaction and retention."""
