"""Operations for preparing text corpora: filtering, deduplication, mixing and tokenized output."""
