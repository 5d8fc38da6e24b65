"""Reading and writing tables: conformed readers, CSV staging, keyed upsert tables."""
