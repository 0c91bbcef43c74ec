"""Row-level column functions: label cast, tokenizer, split keys."""

from tagsift.functions.labels import CLASSES, cast_label, invalid_reason, is_trainable
from tagsift.functions.splits import TEST, TRAIN, fold_of, group_key, hash_bucket, split_side
from tagsift.functions.text import ASCII_WHITESPACE, token_count, tokenize

__all__ = [
    "ASCII_WHITESPACE",
    "CLASSES",
    "TEST",
    "TRAIN",
    "fold_of",
    "group_key",
    "hash_bucket",
    "invalid_reason",
    "is_trainable",
    "split_side",
    "token_count",
    "tokenize",
]
