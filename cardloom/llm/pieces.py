"""Segmentation of texts into subword pieces by way of distinct marked words.

A sentencepiece model writes every space as the marker U+2581 and puts one before
the text.  When no piece of its vocabulary has a marker after another character,
no piece reaches from one marked word into the next, so a text's pieces are those
of its marked words in order, and each distinct word needs segmenting only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import sentencepiece

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: Words that one task keeps, and their characters; beyond either the table starts anew.
TABLE_WORDS, TABLE_CHARACTERS = 300_000, 4_000_000
LONGEST_KEPT_WORD = 200

MARKED_WORDS = re.compile(" *[^ ]+| +")
#: Texts whose pieces differ when a model rewrites characters or drops spaces.
PROBES = ("a  b", " a", "a ", "ﬁx ①", "x y\n z\t", "Á 　b", "<s> </s> <unk>")


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content, read once where the job is planned and sent along
    with the tasks.  ``path`` defaults to the 32k model in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def marked_words(text: str) -> list[str]:
    """Split a text before each run of spaces that follows another character.

    Each word is given without its first marker, which the model adds again:
    ``"a  b"`` gives ``["a", " b"]``."""
    text = text.replace(MARKER, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in MARKED_WORDS.findall(" " + text)]
    return text.split(" ")


def whole_text(text: str) -> list[str]:
    return [text] if text else []


def segment(processor: sentencepiece.SentencePieceProcessor, word: str) -> list[int]:
    """Ids of one marked word; the empty word is a marker at the end of a text."""
    return processor.encode(word) if word else [processor.piece_to_id(MARKER)]


def splitter(processor: sentencepiece.SentencePieceProcessor) -> Callable[[str], list[str]]:
    """How texts may be split for this model: into marked words, or not at all when
    some piece crosses a marker or the model rewrites its input."""
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
    if crossing or any(
        processor.encode(text) != [i for word in marked_words(text) for i in segment(processor, word)]
        for text in PROBES
    ):
        return whole_text
    return marked_words


class WordTable(dict):
    """Values of distinct marked words, computed at first sight.

    Long words are computed each time, and ``trim`` empties a full table, so a
    task's memory stays bounded however many distinct words it meets."""

    def __init__(self, value_of: Callable[[str], object]):
        self.value_of = value_of
        self.characters = 0

    def __missing__(self, word: str):
        value = self.value_of(word)
        if len(word) <= LONGEST_KEPT_WORD:
            self[word] = value
            self.characters += len(word)
        return value

    def trim(self) -> None:
        if len(self) > TABLE_WORDS or self.characters > TABLE_CHARACTERS:
            self.clear()
            self.characters = 0
