"""Text encoding, token id decoding and token alignment between two tokenizers."""
