"""DataFrame-to-DataFrame building blocks the jobs compose: event filters and
decoding, the fused hourly aggregation, lookups with size-checked broadcasts,
and seeded synthesis."""
