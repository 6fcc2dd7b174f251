"""Operations for preparing text corpora: fingerprints, archives, filters, de-duplication and packing."""
