"""Result sinks: idempotent upsert, append-only, and the write-attempt log."""
