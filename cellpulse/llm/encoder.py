"""BPE encoding of whole texts that encodes each distinct word once.

A BPE tokenizer splits text before any merge. A space that is followed by a
visible character always opens a new piece, or belongs to none where the
tokenizer drops white space. Text can therefore be cut there, and every word is
encoded once per worker process and looked up afterwards. Texts that spell out a
special token are encoded whole. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np

# A space in front of a character that no tokenizer takes for white space.
_CUT = re.compile("\x20(?=[!-~¡-ᙿ、-퟿])")
_JOINED = 64


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, keeping the ids of known words.

    ``max_words`` bounds the memory: the table is emptied when it is reached.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._drops_space = len(self._encode(["\x20"])[0]) == 0
        self._drops_case = np.array_equal(*self._encode([ascii_uppercase, ascii_lowercase]))
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 14, dtype=np.int64)

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in encoded]

    def _cut(self, text: str | None) -> list[str]:
        if not text or any(token in text for token in self._special):
            return [text or ""]
        if self._drops_case:  # fewer distinct words
            text = text.encode().lower().decode()
        return _CUT.split(text)

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, encoded many at once, and where words seem to start."""
        parts = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
        if not self._drops_space or not self._special:
            ids = np.concatenate(self._encode(["\x20" + "\x20".join(part) for part in parts]))
            return ids, np.flatnonzero(self._opens_word[ids])
        # No word holds a special token, so one can mark where each word ends.
        token, mark = next(iter(self._special.items()))
        ids = np.concatenate(self._encode(["".join(word + token for word in part) for part in parts]))
        marks = np.flatnonzero(ids == mark)
        return ids[ids != mark], np.append(0, marks[:-1] - np.arange(len(marks) - 1))

    def _learn(self, words: list[str]) -> None:
        ids, starts = self._joined(words)
        if len(starts) != len(words):  # a space inside a word, in front of unusual white space
            each = self._encode(["\x20" + w for w in words])
            ids = np.concatenate(each)
            lengths = np.array([len(e) for e in each])
        else:
            lengths = np.diff(np.append(starts, len(ids)))
        n = len(self._known)
        used = int(self._ends[n])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while n + len(words) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[used : used + len(ids)] = ids
        self._ends[n + 1 : n + 1 + len(words)] = used + np.cumsum(lengths)
        self._known.update(zip(words, range(n, n + len(words))))

    def encode(self, texts: Sequence[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, each text closed by ``end_id``,
        and the number of ids of each text. A null text counts as empty."""
        if len(self._known) > self._max_words:
            self._forget()
        pieces = [self._cut(t) for t in texts]
        words = [w for p in pieces for w in p[1:]]
        places = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            self._learn(list(dict.fromkeys([words[i] for i in unknown.tolist()])))
            places[unknown] = [self._known[words[i]] for i in unknown.tolist()]
        heads = self._encode([p[0] for p in pieces])

        # One run of ids per head, per word and per end id, gathered at once.
        per_text = np.array([len(p) + 1 for p in pieces], dtype=np.int64)
        last = np.cumsum(per_text) - 1
        first = last - per_text + 1
        is_word = np.ones(int(per_text.sum()), dtype=bool)
        is_word[first] = is_word[last] = False
        source = np.concatenate([*heads, np.array([end_id], dtype=np.uint32)])
        head_lengths = np.array([len(h) for h in heads], dtype=np.int64)
        begins = np.empty(len(is_word), dtype=np.int64)
        lengths = np.empty(len(is_word), dtype=np.int64)
        begins[is_word] = self._ends[places] + len(source)
        lengths[is_word] = self._ends[places + 1] - self._ends[places]
        begins[first] = np.cumsum(head_lengths) - head_lengths
        lengths[first] = head_lengths
        begins[last] = len(source) - 1
        lengths[last] = 1
        ends = np.cumsum(lengths)
        take = np.repeat(begins - (ends - lengths), lengths)
        take += np.arange(len(take))
        from_table = take >= len(source)
        out = np.empty(len(take), dtype=np.uint32)
        out[from_table] = self._ids[take[from_table] - len(source)]
        out[~from_table] = source[take[~from_table]]
        return out, np.add.reduceat(lengths, first) if len(first) else lengths


_ENCODERS: dict[str, WordEncoder] = {}


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, made on first use and kept."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if tokenizer_json not in _ENCODERS:
        _ENCODERS[tokenizer_json] = WordEncoder(tokenizer_json)
    return _ENCODERS[tokenizer_json]
