"""Column expressions shared by the jobs."""

from wayline.functions.text import (
    ASCII_WHITESPACE,
    java_split,
    split_space,
    split_whitespace,
)
from wayline.functions.render import tuple_line, transport_text, word_count_line

__all__ = [
    "ASCII_WHITESPACE",
    "java_split",
    "split_space",
    "split_whitespace",
    "tuple_line",
    "transport_text",
    "word_count_line",
]
