"""Corpus operator tests. Tokenizers are read from the directory set in TOKENIZER_DIR."""
