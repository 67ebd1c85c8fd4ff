"""Operations for preparing text corpora: filters, deduplication, search, mixing, packing."""
