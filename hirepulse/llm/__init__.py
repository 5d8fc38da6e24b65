"""Operators that turn a raw document corpus into training data: quality and
toxicity scores, url and license filters, duplicate removal, benchmark
decontamination, source mixing and sharding. Nothing else in the library
depends on this subpackage."""
