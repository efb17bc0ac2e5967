"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from loopledger.llm.arrays import lengths_to_offsets, row_sums
from loopledger.llm.word_memory import TokenSequences, WordTokenCache
from loopledger.llm.words import CASE_SENSITIVE_TABLE, Words

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "`"
_PROBE_TEXT = " It's  two\twords,\r\n\n12 Étés: naïve. "
# A plain word contains only ASCII and Latin-1 letters.
_PLAIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LATIN_1 = bytes(range(256)).decode("latin-1")
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])

TextToIds = Callable[[str], list[int]]


@dataclass(frozen=True)
class Encoder:
    """A text encoder built from a serialised tokenizer and an end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and no token spans whitespace or joins a letter to a
    following full stop or comma. Words and punctuation can then be encoded independently, so each worker can
    cache their token ids and encode only cache misses, which is several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Encoder:
        """Load a tokenizer file. Raises ValueError if ``by_word`` would change the token ids of a probe text."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = cls(definition, end_id)._tokenizer
        words = (
            _split_words_and_punctuation(pa.array([_PROBE_TEXT])).strings().to_pylist()
        )
        if by_word and _ids(tokenizer, _PROBE_TEXT) != [
            token for word in words for token in _ids(tokenizer, word.decode())
        ]:
            raise ValueError(
                f"the tokens of {path} reach across words, so it cannot encode word by word"
            )
        return cls(definition, end_id, by_word)

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments; each process builds its own tokenizer and word cache."""
        return type(self), (self.definition, self.end_id, self.by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the token count per text."""
        if self.by_word:
            words = _split_words_and_punctuation(texts)
            ids, sizes = self._memory.spell(words, self._spell_new)
            sizes = row_sums(sizes, words.bounds)
        else:
            ids, sizes = _encode_individually(
                partial(_ids, self._tokenizer), texts.to_pylist()
            )
        return np.insert(ids, lengths_to_offsets(sizes)[1:], self.end_id), sizes + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_ids(self) -> TextToIds | None:
        return _build_plain_word_fast_path(self._tokenizer)

    @cached_property
    def _memory(self) -> WordTokenCache:
        return WordTokenCache(max(self._tokenizer.get_vocab().values()))

    def _spell_new(self, words: pa.Array) -> TokenSequences:
        words = words.cast(pa.large_string())
        default_encode = partial(_ids, self._tokenizer)
        is_plain = np.asarray(
            pc.match_substring_regex(words, f"^{_PLAIN_WORD_PATTERN.pattern}$")
        )
        texts = np.asarray(words)
        batches = [
            _encode_batched(default_encode, texts[~is_plain]),
            _encode_batched(self._plain_ids or default_encode, texts[is_plain]),
        ]
        return _concat_sequences(batches).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return encoding.ids


def _build_plain_word_fast_path(tokenizer: Tokenizer) -> TextToIds | None:
    """Build an encoding function for plain words that bypasses the normaliser and pre-tokenizer regexes.

    Those steps cost more than the model itself, so their output is precomputed for each letter. Returns None if
    either step is missing, an added token is a plain word, or the fast path encodes a probe text differently.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
        map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens)
    ):
        return None

    def preprocess(letter: str) -> str:
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)

    def encode_fast(text: str) -> list[int]:
        return _ids(minimal_tokenizer, text.translate(translation_table))

    letters = "".join(_PLAIN_WORD_PATTERN.findall(_LATIN_1))
    translation_table = [
        preprocess(character) if character in letters else character
        for character in _LATIN_1
    ]
    minimal_tokenizer = Tokenizer(tokenizer.model)
    minimal_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    probe = " ".join([letters, letters[::-1], *letters])
    return encode_fast if encode_fast(probe) == _ids(tokenizer, probe) else None


def _encode_individually(encode: TextToIds, texts: Sequence[str]) -> TokenSequences:
    encoded = (np.array(encode(text), TOKEN_ID_DTYPE) for text in texts)
    return _concat_sequences(
        [TokenSequences(ids, np.array([len(ids)])) for ids in encoded]
    )


def _encode_batched(encode: TextToIds, words: Sequence[str]) -> TokenSequences:
    """Encode words in separator-delimited batches, falling back to one call per word if the separator is ambiguous."""
    separator_ids = encode(_WORD_SEPARATOR)
    batches = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch_words = words[start : start + _WORDS_PER_CALL]
        ids = np.array(
            encode(f" {_WORD_SEPARATOR} ".join(["", *batch_words, ""])), TOKEN_ID_DTYPE
        )
        if (
            len(separator_ids) == 1
            and len(bounds := np.flatnonzero(ids == separator_ids[0]))
            == len(batch_words) + 1
        ):
            batches.append(
                TokenSequences(
                    ids[ids != separator_ids[0]], bounds[1:] - bounds[:-1] - 1
                )
            )
        else:
            batches.append(_encode_individually(encode, batch_words))
    return _concat_sequences(batches)


def _concat_sequences(batches: list[TokenSequences]) -> TokenSequences:
    empty = TokenSequences(np.empty(0, TOKEN_ID_DTYPE), np.empty(0, np.int64))
    return TokenSequences(*map(np.concatenate, zip(empty, *batches)))


def _split_words_and_punctuation(texts: pa.Array) -> Words:
    """Split texts on whitespace, then split off any trailing full stop or comma that follows an ASCII letter."""
    words = Words.of(texts, CASE_SENSITIVE_TABLE)
    last_bytes = words.content.take(words.ends - 1)
    word_indices = np.flatnonzero((last_bytes == ord(".")) | (last_bytes == ord(",")))
    offsets = words.ends[word_indices] - 1
    follows_letter = _IS_LETTER[words.content[offsets - 1]] & (
        offsets > words.starts[word_indices]
    )
    word_indices = word_indices[follows_letter]
    offsets = offsets[follows_letter]
    starts = np.insert(words.starts, word_indices + 1, offsets)
    ends = np.insert(words.ends, word_indices, offsets)
    return Words(
        words.content,
        starts,
        ends,
        words.bounds + np.searchsorted(word_indices, words.bounds),
    )
