"""Operations for preparing language-model training data: filters, duplicate removal, mixing, packing, search."""
