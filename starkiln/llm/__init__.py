"""Operations for preparing text corpora: sharding, filtering, deduplication, scoring, tokenizing."""
