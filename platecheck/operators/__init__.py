"""DataFrame operators: structure and dedup, cleaning rules, group backfill,
quarantine routing, the dimensional model, dense id numbering, ordered
per-group operations, quality gates and bounded-memory sketches."""
